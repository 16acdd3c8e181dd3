-- uses: extract_video_ids
SELECT video_id, coalesce(links, 0) AS links, timezone('UTC', first_requested) AS first_requested,
    coalesce(pages, 0) AS pages, timezone('UTC', last_polled) AS last_polled,
    CASE WHEN links > 0 AND pages > 0 THEN 'watched' WHEN pages > 0 THEN 'not requested'
         WHEN video_id IS NOT NULL THEN 'never polled' ELSE 'unusable link' END AS status
FROM (
    SELECT video_id, count(*) AS links, min(added_at) AS first_requested
    FROM extract_video_ids JOIN watch_urls USING (watch_id) GROUP BY video_id)
FULL JOIN (
    SELECT video_id, count(DISTINCT fetch_id) AS pages, max(fetched_at) AS last_polled
    FROM thread_pages GROUP BY video_id) USING (video_id)
