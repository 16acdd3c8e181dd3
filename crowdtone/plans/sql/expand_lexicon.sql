-- uses: comment_words
WITH RECURSIVE
contained AS (SELECT DISTINCT id, word, polarity FROM comment_words LEFT JOIN lexicon USING (word)),
estimates(step, word, comments, estimate) AS (
    SELECT 0, word, count(*), coalesce(polarity / 1000, 0) FROM contained GROUP BY word, polarity
    UNION ALL
    SELECT step + 1, word, count(*), coalesce(polarity / 1000, avg(mood))
    FROM (
        SELECT step, word, polarity, avg(estimate) OVER (PARTITION BY id) AS mood
        FROM estimates JOIN contained USING (word) WHERE step < 5)
    GROUP BY step, word, polarity)
SELECT word, comments, estimate FROM estimates ANTI JOIN lexicon USING (word) WHERE step = 5
