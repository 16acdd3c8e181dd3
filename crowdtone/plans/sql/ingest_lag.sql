-- uses: comments
SELECT "timestamp"::DATE AS day,
    CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'early' WHEN lag < 60 THEN 'minute'
         WHEN lag < 3600 THEN 'hour' WHEN lag < 86400 THEN 'day' ELSE 'older' END AS band,
    count(*) AS comments, avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM (SELECT *, (epoch_us("timestamp") - epoch_us(published_at)) / 1e6 AS lag FROM comments)
GROUP BY ALL
