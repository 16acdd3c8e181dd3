-- uses: analysed
SELECT video_id, if(sentiment_score = 1, 0.75, floor(sentiment_score * 4) / 4 + 0) AS score_from,
    floor(sentiment_magnitude * 2) / 2 AS magnitude_from, count(*) AS comments
FROM analysed WHERE sentiment_score IS NOT NULL GROUP BY ALL
