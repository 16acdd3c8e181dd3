-- The gazetteer's entities in a relation texts (id, text).
-- uses: sentence_tokens
SELECT id, name AS entity_name, type AS entity_type, count(*) AS mentions,
    count(*) / sum(count(*)) OVER (PARTITION BY id) AS entity_salience,
    list(DISTINCT sentence) AS sentences
FROM sentence_tokens JOIN gazetteer USING (word)
GROUP BY id, name, type
