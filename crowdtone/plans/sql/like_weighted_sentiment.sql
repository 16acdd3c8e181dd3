-- uses: analysed
SELECT video_id, count(*) AS scored, sum(weight)::BIGINT AS total_weight,
    avg(sentiment_score) AS mean_score,
    sum(weight * sentiment_score) / sum(weight) AS weighted_score
FROM (SELECT *, 1 + if(like_count > 0, like_count, 0)::BIGINT AS weight FROM analysed)
WHERE sentiment_score IS NOT NULL GROUP BY video_id
