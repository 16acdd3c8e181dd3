-- uses: entity_links
SELECT a.name AS name_a, a.type AS type_a, b.name AS name_b, b.type AS type_b, comments,
    comments / either AS overlap, mean_score
FROM entity_links WHERE a < b AND comments >= 2
