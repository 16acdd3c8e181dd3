-- uses: comment_emotions
WITH measured AS (
    SELECT a.emotion AS emotion_a, b.emotion AS emotion_b, count(*) AS comments,
        CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
        THEN corr(a.score, b.score) END AS correlation
    FROM comment_emotions AS a JOIN comment_emotions AS b ON a.id = b.id AND a.emotion < b.emotion
    WHERE a.score IS NOT NULL AND b.score IS NOT NULL GROUP BY ALL)
SELECT emotion_a, emotion_b, coalesce(comments, 0) AS comments, correlation
FROM (
    SELECT a.emotion AS emotion_a, b.emotion AS emotion_b
    FROM emotions AS a JOIN emotions AS b ON a.emotion < b.emotion)
LEFT JOIN measured USING (emotion_a, emotion_b)
