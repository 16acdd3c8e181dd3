SELECT DISTINCT * REPLACE (timezone('UTC', "timestamp") AS "timestamp")
FROM video_comments
WHERE delivery_id IN (SELECT min(delivery_id) FROM video_comments WHERE id IS NOT NULL GROUP BY id)
