-- uses: comments, comment_words
SELECT id, video_id, published_at, author, text, like_count, matched_terms
FROM comments
JOIN (
    SELECT id, string_agg(DISTINCT word, ' ' ORDER BY word) AS matched_terms
    FROM comment_words WHERE word IN ('audio', 'editing', 'music') GROUP BY id) USING (id)
WHERE type = 'comment' AND published_at >= '2024-01-10' AND published_at < '2024-02-20'
