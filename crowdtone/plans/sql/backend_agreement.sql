-- uses: analysed, score_sentiment
SELECT service.sentiment_label AS service_label, offline.sentiment_label AS lexicon_label,
    count(*) AS comments, avg(abs(service.sentiment_score - offline.sentiment_score)) AS mean_gap
FROM analysed AS service JOIN score_sentiment AS offline USING (id)
GROUP BY ALL
