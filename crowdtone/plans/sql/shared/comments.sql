-- The first delivery of each comment, with both times in UTC.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(published_at,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
    THEN timezone('UTC', try_cast(published_at AS TIMESTAMPTZ)) END AS published_at,
    timezone('UTC', "timestamp") AS "timestamp")
FROM (SELECT DISTINCT * FROM video_comments)
WHERE delivery_id IN (SELECT min(delivery_id) FROM video_comments WHERE id IS NOT NULL GROUP BY id)
