-- uses: comments
SELECT delivery_id, video_id, id, type, published_at, author, text, like_count, "timestamp",
    deliveries
FROM comments
JOIN (
    SELECT id, count(DISTINCT delivery_id) AS deliveries FROM video_comments GROUP BY id) USING (id)
