WITH objects AS (
    SELECT record_offset, "timestamp", CASE WHEN json_type(body) = 'OBJECT' THEN body END AS message
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS body FROM topic_records)),
fields AS (
    SELECT record_offset, message ->> 'video_id' AS video_id, message ->> 'id' AS id,
        message ->> 'type' AS type, message ->> 'published_at' AS published_at,
        message ->> 'author' AS author, message ->> 'text' AS text,
        CASE WHEN json_type(message, 'like_count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(message ->> 'like_count' AS INT) END AS like_count,
        timezone('UTC', "timestamp") AS "timestamp", message IS NULL AS corrupt
    FROM objects)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(published_at,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
    THEN timezone('UTC', try_cast(published_at AS TIMESTAMPTZ)) END AS published_at)
FROM fields
