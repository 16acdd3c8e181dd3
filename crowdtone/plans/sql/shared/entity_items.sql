-- Every item of every comment's entity list.
-- uses: analysed
SELECT * EXCLUDE (item, entities),
    item.name AS entity_name, item.type AS entity_type, item.salience AS entity_salience,
    item.sentiment_score AS entity_sentiment_score,
    item.sentiment_magnitude AS entity_sentiment_magnitude,
    CASE WHEN item.sentiment_score > 0.6 THEN 'very positive'
         WHEN item.sentiment_score > 0.2 THEN 'positive'
         WHEN item.sentiment_score >= -0.2 THEN 'neutral'
         WHEN item.sentiment_score >= -0.6 THEN 'negative'
         WHEN item.sentiment_score < -0.6 THEN 'very negative' END AS entity_sentiment_label
FROM (
    SELECT *, unnest(entities) AS item, generate_subscripts(entities, 1)::INT - 1 AS entity_position
    FROM analysed)
