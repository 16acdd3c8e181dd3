-- uses: comments, widen_emotions
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, most_relevant_emotion,
    count(*) AS comments
FROM (
    SELECT id,
        time_bucket(INTERVAL 6 HOUR, "timestamp") - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM comments)
JOIN widen_emotions USING (id)
WHERE most_relevant_emotion IS NOT NULL GROUP BY ALL
