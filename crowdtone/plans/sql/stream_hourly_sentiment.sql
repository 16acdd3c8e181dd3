-- uses: record_texts as texts, lexicon_sentiment
SELECT video_id, date_trunc('hour', published_at) AS window_start, count(*) AS comments,
    count(sentiment_score) AS scored, avg(sentiment_score) AS mean_score
FROM parse_comments JOIN lexicon_sentiment ON lexicon_sentiment.id = record_offset
WHERE published_at IS NOT NULL
    AND record_offset IN (
        SELECT min(record_offset) FROM parse_comments WHERE id IS NOT NULL GROUP BY id)
GROUP BY ALL
