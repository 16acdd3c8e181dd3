-- uses: record_texts as texts, tokenized
SELECT day, count(*) AS records, count(*) FILTER (fault = 'corrupt') AS corrupt,
    count(*) FILTER (fault = 'id') AS without_id, count(*) FILTER (fault = 'time') AS without_time,
    count(*) FILTER (fault = 'text') AS without_text
FROM (
    SELECT "timestamp"::DATE AS day,
        CASE WHEN corrupt THEN 'corrupt' WHEN record.id IS NULL THEN 'id'
             WHEN published_at IS NULL THEN 'time' WHEN NOT scorable THEN 'text' END AS fault
    FROM parse_comments AS record JOIN tokenized ON tokenized.id = record_offset)
GROUP BY day
