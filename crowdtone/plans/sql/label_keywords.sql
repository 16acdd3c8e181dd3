-- uses: analyses, comment_words
WITH labelled AS (
    SELECT DISTINCT id, word, sentiment_label FROM comment_words JOIN analyses USING (id)),
weights AS (
    SELECT sentiment_label, word, inside, total - inside AS outside,
        inside / (outside + 10) AS weight
    FROM (SELECT sentiment_label, word, count(*) AS inside FROM labelled GROUP BY ALL)
    JOIN (SELECT word, count(*) AS total FROM labelled GROUP BY ALL) USING (word))
SELECT sentiment_label,
    (row_number() OVER (PARTITION BY sentiment_label ORDER BY weight DESC, word))::INT AS rank,
    word, inside, outside, weight
FROM weights QUALIFY rank <= 25
