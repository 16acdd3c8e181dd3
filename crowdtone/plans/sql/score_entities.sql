-- uses: comments as texts, lexicon_entities
SELECT * EXCLUDE (entity_salience) FROM lexicon_entities
