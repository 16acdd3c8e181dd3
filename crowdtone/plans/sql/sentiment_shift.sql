-- uses: analysed, marks
SELECT mark_id, name,
    count(sentiment_score) FILTER (published_at < marked_at) AS scored_before,
    count(sentiment_score) FILTER (published_at >= marked_at) AS scored_after,
    avg(sentiment_score) FILTER (published_at < marked_at) AS mean_before,
    avg(sentiment_score) FILTER (published_at >= marked_at) AS mean_after,
    mean_after - mean_before AS shift
FROM marks AS m
LEFT JOIN analysed AS c ON coalesce(m.video_id, c.video_id) = c.video_id
    AND published_at >= opens AND published_at < closes
GROUP BY mark_id, name
