-- uses: entity_sentiment_over_time as weekly
SELECT week,
    (row_number() OVER (
        PARTITION BY week ORDER BY rise DESC, entity_name, entity_type
    ))::INT AS rank,
    entity_name, entity_type, comments, previous_comments, rise
FROM (
    SELECT w.*, coalesce(p.comments, 0) AS previous_comments, w.comments - previous_comments AS rise
    FROM weekly AS w
    LEFT JOIN weekly AS p
        ON p.entity_name = w.entity_name AND p.entity_type = w.entity_type AND p.week = w.week - 7)
WHERE rise > 0 QUALIFY rank <= 20
