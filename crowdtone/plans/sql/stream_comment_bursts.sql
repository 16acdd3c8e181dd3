-- uses: analysed
WITH gaps AS (
    SELECT *, published_at - lag(published_at) OVER in_order AS gap
    FROM analysed WHERE published_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY video_id ORDER BY published_at, id)),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER in_order AS burst
    FROM gaps WINDOW in_order AS (PARTITION BY video_id ORDER BY published_at, id))
SELECT video_id, min(published_at) AS first_published, max(published_at) AS last_published,
    count(*) AS comments, avg(sentiment_score) AS mean_score
FROM numbered GROUP BY video_id, burst
