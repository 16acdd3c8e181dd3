-- uses: comments
SELECT video_id,
    (row_number() OVER (PARTITION BY video_id ORDER BY published_at, id DESC))::INT AS "position",
    id, published_at, author, text, like_count
FROM (
    SELECT * FROM comments WHERE published_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY published_at DESC, id) <= 30)
