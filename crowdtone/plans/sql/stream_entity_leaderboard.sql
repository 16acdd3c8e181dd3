-- uses: analyses
SELECT type AS entity_type,
    (row_number() OVER (PARTITION BY type ORDER BY count(*) DESC, name))::INT AS rank,
    name AS entity_name, count(*) AS mentions, avg(sentiment_score) AS mean_score
FROM (SELECT unnest(entities, recursive := true) FROM analyses)
WHERE name IS NOT NULL AND type IS NOT NULL GROUP BY type, name QUALIFY rank <= 10
