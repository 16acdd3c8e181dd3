-- Those entities with the sentiment of the sentences that name them.
-- uses: gazetteer_entities, hits
SELECT *,
    CASE WHEN entity_sentiment_score > 0.6 THEN 'very positive'
         WHEN entity_sentiment_score > 0.2 THEN 'positive'
         WHEN entity_sentiment_score >= -0.2 THEN 'neutral'
         WHEN entity_sentiment_score >= -0.6 THEN 'negative'
         WHEN entity_sentiment_score < -0.6 THEN 'very negative' END AS entity_sentiment_label
FROM (
    SELECT id, entity_name, entity_type, entity_salience,
        coalesce(sum(polarity) / (1000 * count(polarity)), 0) AS entity_sentiment_score,
        coalesce(sum(abs(polarity)) / 1000, 0) AS entity_sentiment_magnitude
    FROM (SELECT *, unnest(sentences) AS sentence FROM gazetteer_entities)
    LEFT JOIN hits USING (id, sentence)
    GROUP BY ALL)
