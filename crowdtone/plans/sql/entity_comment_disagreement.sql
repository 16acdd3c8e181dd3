-- uses: mentions
SELECT id, entity_position, video_id, entity_name, entity_type, sentiment_score,
    entity_sentiment_score
FROM mentions
WHERE entity_sentiment_score > 0.2 AND sentiment_score < -0.2
   OR entity_sentiment_score < -0.2 AND sentiment_score > 0.2
