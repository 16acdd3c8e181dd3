-- uses: comments as texts, gazetteer_entities
SELECT * EXCLUDE (sentences) FROM gazetteer_entities
