-- uses: analysed, entity_items, widen_emotions
WITH felt AS (
    SELECT video_id, most_relevant_emotion AS top_emotion
    FROM analysed JOIN widen_emotions USING (id)
    WHERE most_relevant_emotion IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, top_emotion) = 1),
discussed AS (
    SELECT video_id, entity_name AS top_entity
    FROM entity_items WHERE entity_name IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY count(DISTINCT id) DESC, top_entity) = 1)
SELECT video_id, count(*) AS comments, count(sentiment_score) AS scored,
    count(DISTINCT author) AS authors, sum(coalesce(like_count, 0))::BIGINT AS likes,
    avg(sentiment_score) AS mean_score, top_emotion, top_entity
FROM analysed LEFT JOIN felt USING (video_id) LEFT JOIN discussed USING (video_id)
GROUP BY ALL
