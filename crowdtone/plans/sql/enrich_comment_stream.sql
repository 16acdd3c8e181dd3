-- uses: record_texts as texts, lexicon_sentiment
-- uses: lexicon_emotion_scores as emotion_scores, emotion_columns
SELECT * EXCLUDE (corrupt)
FROM parse_comments
JOIN (
    SELECT id AS record_offset, sentiment_score::FLOAT AS sentiment_score,
        sentiment_magnitude::FLOAT AS sentiment_magnitude, sentiment_label,
        coalesce(array_to_string(keywords, ' '), '') AS filtered_tokens
    FROM lexicon_sentiment JOIN tokenized USING (id)) USING (record_offset)
JOIN (
    SELECT id AS record_offset, most_relevant_emotion,
        COLUMNS(* EXCLUDE (id, most_relevant_emotion))::FLOAT
    FROM emotion_columns) USING (record_offset)
