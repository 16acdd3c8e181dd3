-- uses: enrich_comment_stream, lexicon_entities
SELECT record_offset, video_id, id, type, published_at, author, text, like_count, "timestamp",
    sentiment_score, sentiment_magnitude, sentiment_label, filtered_tokens, entity_name,
    entity_type, entity_salience, entity_sentiment_label, entity_sentiment_score,
    entity_sentiment_magnitude, most_relevant_emotion, neutral, approval, realization, disapproval,
    annoyance, disappointment, admiration, anger, optimism, disgust, sadness, surprise, amusement,
    excitement, embarrassment, confusion, fear, desire, caring, joy, curiosity, nervousness, pride,
    relief, remorse, grief, gratitude, love
FROM enrich_comment_stream
JOIN (
    SELECT id AS record_offset, entity_name, entity_type, entity_salience::FLOAT AS entity_salience,
        entity_sentiment_label, entity_sentiment_score::FLOAT AS entity_sentiment_score,
        entity_sentiment_magnitude::FLOAT AS entity_sentiment_magnitude
    FROM lexicon_entities) USING (record_offset)
