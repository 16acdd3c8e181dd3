SELECT video_id, type, id, published_at, author, text, like_count
FROM relay_requests WHERE http.method = 'POST'
