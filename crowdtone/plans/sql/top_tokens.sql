-- uses: comment_words
SELECT video_id,
    (row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, word))::INT AS rank,
    word, count(*) AS occurrences, count(DISTINCT id) AS comments
FROM comment_words GROUP BY video_id, word QUALIFY rank <= 20
