-- uses: analysed, widen_emotions
SELECT sentiment_label, most_relevant_emotion, count(*) AS comments,
    count(*) / sum(count(*)) OVER (PARTITION BY sentiment_label) AS share
FROM analysed LEFT JOIN widen_emotions USING (id) GROUP BY 1, 2
