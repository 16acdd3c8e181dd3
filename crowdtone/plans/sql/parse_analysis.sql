WITH judged AS (
    SELECT payload_id, id, body,
        CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
             WHEN (body ->> 'error') IS NOT NULL THEN 'error' ELSE 'ok' END AS status
    FROM (SELECT *, try_cast(payload AS JSON) AS body FROM analysis_payloads)),
documents AS (
    SELECT payload_id, (body ->> 'document_sentiment_score')::DOUBLE AS score,
        (body ->> 'document_sentiment_magnitude')::DOUBLE AS magnitude,
        json_extract(body, '$.entities[*]') AS items
    FROM judged WHERE status = 'ok'),
entities AS (
    SELECT payload_id, generate_subscripts(items, 1)::INT - 1 AS entity_position,
        unnest(items) AS item, (unnest(items) ->> 'sentiment_score')::DOUBLE AS own_score
    FROM documents)
SELECT payload_id, id, status, CASE WHEN status = 'error' THEN body ->> 'error' END AS error,
    score::FLOAT AS sentiment_score, magnitude::FLOAT AS sentiment_magnitude,
    CASE WHEN score > 0.6 THEN 'very positive'
         WHEN score > 0.2 THEN 'positive'
         WHEN score >= -0.2 THEN 'neutral'
         WHEN score >= -0.6 THEN 'negative'
         WHEN score < -0.6 THEN 'very negative' END AS sentiment_label,
    entity_position, item ->> 'name' AS entity_name, item ->> 'type' AS entity_type,
    (item ->> 'salience')::DOUBLE::FLOAT AS entity_salience,
    CASE WHEN own_score > 0.6 THEN 'very positive'
         WHEN own_score > 0.2 THEN 'positive'
         WHEN own_score >= -0.2 THEN 'neutral'
         WHEN own_score >= -0.6 THEN 'negative'
         WHEN own_score < -0.6 THEN 'very negative' END AS entity_sentiment_label,
    own_score::FLOAT AS entity_sentiment_score,
    (item ->> 'sentiment_magnitude')::DOUBLE::FLOAT AS entity_sentiment_magnitude
FROM judged LEFT JOIN documents USING (payload_id) LEFT JOIN entities USING (payload_id)
