WITH threads AS (
    SELECT fetch_id, video_id, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS place
    FROM (SELECT DISTINCT * FROM thread_pages)),
checked AS (
    SELECT *, item.snippet.topLevelComment.snippet AS fields,
        CASE WHEN item.id IS NULL THEN 'id'
             WHEN fields['authorDisplayName'] IS NULL THEN 'authorDisplayName'
             WHEN fields['textDisplay'] IS NULL THEN 'textDisplay'
             WHEN fields['publishedAt'] IS NULL THEN 'publishedAt'
             WHEN fields['likeCount'] IS NULL THEN 'likeCount' END AS missing_field
    FROM threads)
SELECT fetch_id, place::INT AS "position", video_id, item.id AS id,
    missing_field IS NULL AS accepted, missing_field
FROM checked
