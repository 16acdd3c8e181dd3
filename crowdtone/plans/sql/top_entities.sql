-- uses: mentions
SELECT video_id,
    (row_number() OVER (
        PARTITION BY video_id ORDER BY count(DISTINCT id) DESC, entity_name, entity_type
    ))::INT AS rank,
    entity_name, entity_type, count(DISTINCT id) AS comments, count(*) AS mentions,
    avg(entity_salience) AS mean_salience, avg(entity_sentiment_score) AS mean_score
FROM mentions GROUP BY video_id, entity_name, entity_type QUALIFY rank <= 10
