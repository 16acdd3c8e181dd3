-- uses: mentions
SELECT entity_name, entity_type, week, count(DISTINCT id) AS comments,
    avg(entity_sentiment_score) AS mean_score,
    sum(entity_salience * entity_sentiment_score)
        / nullif(sum(entity_salience) FILTER (entity_sentiment_score IS NOT NULL), 0)
        AS weighted_score
FROM mentions WHERE week IS NOT NULL GROUP BY ALL
