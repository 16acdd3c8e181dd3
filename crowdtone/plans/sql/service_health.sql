WITH answers AS (
    SELECT timezone('UTC', analyzed_at)::DATE AS day, error,
        (document_sentiment_score BETWEEN -1 AND 1) IS NOT TRUE AS unusable
    FROM text_analyses)
SELECT day, count(*) AS calls, count(*) FILTER (unusable) AS failed, top_error
FROM answers
LEFT JOIN (
    SELECT day, error AS top_error FROM answers WHERE unusable AND error IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, error) = 1) USING (day)
GROUP BY ALL
