-- uses: analysed
SELECT video_id, sentiment_label, count(*) AS comments,
    count(*) / sum(count(*)) OVER (PARTITION BY video_id) AS share,
    avg(sentiment_score) AS mean_score, avg(sentiment_magnitude) AS mean_magnitude
FROM analysed GROUP BY video_id, sentiment_label
