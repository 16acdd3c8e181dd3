SELECT watch_id, url,
    try(url_decode(replace(substr(
        list_filter(parameters, lambda p: starts_with(p, 'v=') AND p <> 'v=')[1], 3), '+', ' '
    ))) AS video_id
FROM (
    SELECT *,
        split(array_to_string(split(split_part(url, '#', 1), '?')[2:], '?'), '&') AS parameters
    FROM watch_urls)
