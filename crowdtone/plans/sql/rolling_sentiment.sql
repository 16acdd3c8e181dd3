-- uses: analysed
WITH scored AS (SELECT * FROM analysed WHERE sentiment_score IS NOT NULL AND day IS NOT NULL),
days AS (SELECT DISTINCT video_id, day + unnest(range(7))::INT AS day FROM scored)
SELECT d.video_id, d.day,
    count(*) FILTER (c.day > d.day - 7) AS scored_7d,
    avg(sentiment_score) FILTER (c.day > d.day - 7) AS mean_score_7d,
    count(*) AS scored_to_date, avg(sentiment_score) AS mean_score_to_date
FROM days AS d JOIN scored AS c ON c.video_id = d.video_id AND c.day <= d.day
GROUP BY ALL
