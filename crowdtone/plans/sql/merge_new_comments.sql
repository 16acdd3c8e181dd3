-- uses: comments, parse_comments
SELECT video_id, id, type, published_at, author, text, like_count, "timestamp", 'stored' AS origin
FROM comments
UNION ALL
SELECT video_id, id, type, published_at, author, text, like_count, "timestamp", 'inserted'
FROM parse_comments ANTI JOIN comments USING (id)
WHERE id IS NOT NULL
QUALIFY record_offset = min(record_offset) OVER (PARTITION BY id)
