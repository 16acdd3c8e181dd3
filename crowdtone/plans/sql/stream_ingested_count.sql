-- uses: validate_threads
SELECT video_id, count(DISTINCT fetch_id) AS pages, count(accepted) AS threads,
    count(missing_field) AS rejected, count(DISTINCT id) FILTER (accepted) AS comments
FROM (SELECT DISTINCT video_id, fetch_id FROM thread_pages)
LEFT JOIN validate_threads USING (video_id, fetch_id)
GROUP BY video_id
