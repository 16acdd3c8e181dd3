-- uses: mentions
SELECT video_id, entity_type, entity_sentiment_label, count(*) AS mentions,
    count(DISTINCT id) AS comments,
    count(*) / sum(count(*)) OVER (PARTITION BY video_id, entity_type) AS share
FROM mentions GROUP BY video_id, entity_type, entity_sentiment_label
