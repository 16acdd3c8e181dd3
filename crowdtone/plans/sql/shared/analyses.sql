-- The first usable answer of the language service for each id.
SELECT id, entities,
    document_sentiment_score AS sentiment_score,
    document_sentiment_magnitude AS sentiment_magnitude,
    CASE WHEN document_sentiment_score > 0.6 THEN 'very positive'
         WHEN document_sentiment_score > 0.2 THEN 'positive'
         WHEN document_sentiment_score >= -0.2 THEN 'neutral'
         WHEN document_sentiment_score >= -0.6 THEN 'negative'
         WHEN document_sentiment_score < -0.6 THEN 'very negative' END AS sentiment_label
FROM text_analyses
WHERE analysis_id IN (
    SELECT min(analysis_id) FROM text_analyses
    WHERE document_sentiment_score BETWEEN -1 AND 1 GROUP BY id)
