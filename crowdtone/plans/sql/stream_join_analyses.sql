SELECT delivery_id, d.id, analysis_id,
    (epoch_us(analyzed_at) - epoch_us("timestamp")) / 1e6 AS wait_seconds,
    document_sentiment_score AS sentiment_score, error
FROM (SELECT DISTINCT delivery_id, id, "timestamp" FROM video_comments WHERE id IS NOT NULL) AS d
LEFT JOIN text_analyses AS a
    ON a.id = d.id AND analyzed_at BETWEEN "timestamp" AND "timestamp" + INTERVAL 1 HOUR
