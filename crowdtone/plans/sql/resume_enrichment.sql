-- uses: enrich_comment_stream, gazetteer_entities
SELECT record_offset, record.id, sentiment_label, 1::BIGINT AS comment_rows,
    count(entity_name) AS entity_rows
FROM enrich_comment_stream AS record
LEFT JOIN gazetteer_entities AS entity ON entity.id = record_offset
GROUP BY ALL
