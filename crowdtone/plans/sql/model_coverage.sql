-- uses: analysed, widen_emotions
SELECT video_id,
    CASE WHEN sentiment_score IS NOT NULL THEN 'scored'
         WHEN calls > 0 THEN 'failed' ELSE 'missing' END AS status,
    CASE WHEN sentiment_score IS NULL THEN last_error END AS error,
    count(*) AS comments, count(most_relevant_emotion) AS with_emotions
FROM analysed
LEFT JOIN widen_emotions USING (id)
LEFT JOIN (
    SELECT id, count(*) AS calls, last(error ORDER BY analysis_id) AS last_error
    FROM text_analyses GROUP BY id) USING (id)
GROUP BY ALL
