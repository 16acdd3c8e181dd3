-- uses: comments, delivery_texts as texts, lexicon_sentiment
SELECT c.id, c.video_id,
    earlier.sentiment_label AS first_label, later.sentiment_label AS last_label,
    later.sentiment_score - earlier.sentiment_score AS shift
FROM comments AS c
JOIN (SELECT id, max(delivery_id) AS latest FROM video_comments GROUP BY id) USING (id)
JOIN texts ON texts.id = latest AND texts.text IS DISTINCT FROM c.text
JOIN lexicon_sentiment AS earlier ON earlier.id = c.delivery_id
JOIN lexicon_sentiment AS later ON later.id = latest
