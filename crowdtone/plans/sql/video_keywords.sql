-- uses: comment_words
WITH counts AS (
    SELECT video_id, word, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS videos
    FROM comment_words GROUP BY video_id, word),
weights AS (
    SELECT *, occurrences * ln((SELECT count(DISTINCT video_id) FROM counts) / videos) AS weight
    FROM counts)
SELECT video_id,
    (row_number() OVER (PARTITION BY video_id ORDER BY round(weight, 6) DESC, word))::INT AS rank,
    word, occurrences, videos, weight
FROM weights WHERE weight > 0 QUALIFY rank <= 10
