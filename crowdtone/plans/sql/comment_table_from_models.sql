-- uses: analysed, tokenize_comments, widen_emotions
SELECT video_id, id, type, published_at, author, text, like_count, "timestamp",
    sentiment_score::FLOAT AS sentiment_score, sentiment_magnitude::FLOAT AS sentiment_magnitude,
    sentiment_label, filtered_tokens, felt.* EXCLUDE (id)
FROM analysed
JOIN tokenize_comments USING (id)
LEFT JOIN (
    SELECT id, most_relevant_emotion, COLUMNS(* EXCLUDE (id, most_relevant_emotion))::FLOAT
    FROM widen_emotions) AS felt USING (id)
