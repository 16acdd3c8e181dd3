-- The lexicon's sentiment for a relation texts (id, text).
-- uses: tokenized, hits
SELECT *,
    CASE WHEN sentiment_score > 0.6 THEN 'very positive'
         WHEN sentiment_score > 0.2 THEN 'positive'
         WHEN sentiment_score >= -0.2 THEN 'neutral'
         WHEN sentiment_score >= -0.6 THEN 'negative'
         WHEN sentiment_score < -0.6 THEN 'very negative' END AS sentiment_label
FROM (
    SELECT id,
        if(scorable, coalesce(sum(polarity) / (1000 * count(polarity)), 0), NULL)
            AS sentiment_score,
        if(scorable, coalesce(sum(abs(polarity)) / 1000, 0), NULL) AS sentiment_magnitude
    FROM tokenized LEFT JOIN hits USING (id)
    GROUP BY id, scorable)
