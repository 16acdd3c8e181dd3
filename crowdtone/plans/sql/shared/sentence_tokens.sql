-- Every token of a relation texts (id, text), with its sentence and whether it is negated.
WITH sentences AS (
    SELECT id, generate_subscripts(pieces, 1) AS sentence,
        regexp_extract_all(unnest(pieces), '[a-z0-9_]+') AS words
    FROM (SELECT id, regexp_split_to_array(lower(text), '[.!?]') AS pieces FROM texts))
SELECT id, sentence, word,
    row_number() OVER (PARTITION BY id ORDER BY sentence, place) AS token_number,
    lag(word, 1, '') OVER (PARTITION BY id, sentence ORDER BY place)
        IN ('not', 'no', 'never', 't') AS negated
FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM sentences)
