-- uses: comment_emotions, marks
SELECT mark_id, e.emotion,
    count(score) FILTER (published_at < marked_at) AS scored_before,
    count(score) FILTER (published_at >= marked_at) AS scored_after,
    avg(score) FILTER (published_at < marked_at) AS mean_before,
    avg(score) FILTER (published_at >= marked_at) AS mean_after,
    mean_after - mean_before AS shift
FROM (SELECT *, unnest(range(1, 29)) AS place FROM marks) AS m
JOIN emotions AS e USING (place)
LEFT JOIN comment_emotions AS c ON coalesce(m.video_id, c.video_id) = c.video_id
    AND published_at >= opens AND published_at < closes AND c.emotion = e.emotion
GROUP BY mark_id, e.emotion
