-- uses: comment_table_from_models, entity_table_from_models
SELECT 'comments' AS index_name, id AS doc_id, id, published_at, text, like_count, sentiment_label,
    most_relevant_emotion, NULL AS entity_name
FROM comment_table_from_models
UNION ALL
SELECT 'entities', id || ':' || entity_position, id, published_at, text, like_count,
    sentiment_label, most_relevant_emotion, entity_name
FROM entity_table_from_models
