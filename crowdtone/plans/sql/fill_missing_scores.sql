-- uses: analysed, score_sentiment
SELECT id, 'service' AS source, sentiment_score, sentiment_magnitude, sentiment_label
FROM analysed WHERE sentiment_score IS NOT NULL
UNION ALL
SELECT id, if(sentiment_score IS NULL, 'none', 'lexicon'), sentiment_score, sentiment_magnitude,
    sentiment_label
FROM score_sentiment ANTI JOIN analyses USING (id)
