-- uses: comments, parse_comments
WITH updates AS (
    SELECT * FROM parse_comments WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, record_offset DESC) = 1)
SELECT c.video_id, c.id, c.type, c.published_at, c.author, coalesce(u.text, c.text) AS text,
    coalesce(u.like_count, c.like_count) AS like_count,
    coalesce(u."timestamp", c."timestamp") AS "timestamp",
    if(u.id IS NULL, 'kept', 'updated') AS action
FROM comments AS c LEFT JOIN updates AS u ON u.id = c.id AND u."timestamp" > c."timestamp"
UNION ALL
SELECT video_id, id, type, published_at, author, text, like_count, "timestamp", 'inserted'
FROM updates ANTI JOIN comments USING (id)
