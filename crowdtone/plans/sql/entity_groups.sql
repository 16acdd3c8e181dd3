-- uses: entity_links
WITH RECURSIVE reached(a, origin) AS (
    SELECT {name: entity_name, type: entity_type}, {name: entity_name, type: entity_type}
    FROM mentions
    UNION
    SELECT b, origin FROM reached JOIN entity_links USING (a)
    WHERE comments >= 2 AND 20 * comments >= either)
SELECT a.name AS entity_name, a.type AS entity_type, root.name AS group_name,
    root.type AS group_type, count(*) OVER (PARTITION BY root) AS group_size
FROM (SELECT a, min(origin) AS root FROM reached GROUP BY a)
