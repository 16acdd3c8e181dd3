-- uses: mentions
SELECT entity_name, entity_type, count(*) AS mentions,
    count(*) FILTER (entity_sentiment_score > 0.2) AS positive,
    count(*) FILTER (entity_sentiment_score < -0.2) AS negative,
    2 * least(positive, negative) / count(*) AS polarization,
    stddev_pop(entity_sentiment_score) AS score_stddev
FROM mentions WHERE entity_sentiment_score IS NOT NULL
GROUP BY entity_name, entity_type HAVING positive > 0 AND negative > 0
