-- uses: mentions, marks
SELECT mark_id, entity_name, entity_type,
    count(entity_sentiment_score) FILTER (published_at < marked_at) AS mentions_before,
    count(entity_sentiment_score) FILTER (published_at >= marked_at) AS mentions_after,
    avg(entity_sentiment_score) FILTER (published_at < marked_at) AS mean_before,
    avg(entity_sentiment_score) FILTER (published_at >= marked_at) AS mean_after,
    mean_after - mean_before AS shift
FROM marks AS m
JOIN mentions AS c ON coalesce(m.video_id, c.video_id) = c.video_id
    AND published_at >= opens AND published_at < closes
WHERE entity_sentiment_score IS NOT NULL
GROUP BY mark_id, entity_name, entity_type
