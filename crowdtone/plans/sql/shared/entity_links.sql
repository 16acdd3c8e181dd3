-- Entities that share a comment, in both directions.
-- uses: mentions
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY entity) AS total
    FROM (SELECT DISTINCT id, sentiment_score, {name: entity_name, type: entity_type} AS entity
          FROM mentions))
SELECT one.entity AS a, other.entity AS b, count(*) AS comments,
    one.total + other.total - count(*) AS either, avg(one.sentiment_score) AS mean_score
FROM named AS one JOIN named AS other ON one.id = other.id AND one.entity <> other.entity
GROUP BY one.entity, other.entity, one.total, other.total
