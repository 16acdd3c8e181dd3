-- 28 rows for each of a relation texts (id, text), with the lexicon's share for that emotion.
-- uses: emotions, tokenized, hits
WITH felt AS (
    SELECT id, emotion, count(*) AS n
    FROM hits WHERE NOT negated AND token_number <= 512 GROUP BY ALL)
SELECT id, emotion, place,
    CASE WHEN scorable
    THEN coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY id), (emotion = 'neutral')::INT)
    END AS score
FROM (SELECT id, scorable, unnest(range(1, 29)) AS place FROM tokenized)
JOIN emotions USING (place)
LEFT JOIN felt USING (id, emotion)
