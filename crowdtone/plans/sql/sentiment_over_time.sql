-- uses: analysed
SELECT video_id, day, count(*) AS comments, count(sentiment_score) AS scored,
    count(*) FILTER (sentiment_score > 0.2) AS positive,
    count(*) FILTER (sentiment_score < -0.2) AS negative,
    avg(sentiment_score) AS mean_score, avg(sentiment_magnitude) AS mean_magnitude
FROM analysed WHERE day IS NOT NULL GROUP BY ALL
