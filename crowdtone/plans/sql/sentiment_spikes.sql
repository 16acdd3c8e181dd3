-- uses: sentiment_over_time
SELECT *,
    negative >= 3 AND prior_scored >= 5
        AND negative * prior_scored >= 2 * prior_negative * scored AS spike
FROM (
    SELECT d.video_id, d.day, d.scored, d.negative,
        coalesce(sum(p.scored), 0)::BIGINT AS prior_scored,
        coalesce(sum(p.negative), 0)::BIGINT AS prior_negative
    FROM sentiment_over_time AS d
    LEFT JOIN sentiment_over_time AS p
        ON p.video_id = d.video_id AND p.day BETWEEN d.day - 7 AND d.day - 1
    WHERE d.scored > 0 GROUP BY ALL)
