-- uses: entity_links
WITH RECURSIVE
shares AS (SELECT a, b, comments / sum(comments) OVER (PARTITION BY a) AS share FROM entity_links),
nodes AS (SELECT a, count(*) AS neighbours, count(*) OVER () AS n FROM entity_links GROUP BY a),
ranks(step, a, n, centrality) AS (
    SELECT 0, a, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, b, n, 0.15 / n + 0.85 * sum(centrality * share)
    FROM ranks JOIN shares USING (a) WHERE step < 20 GROUP BY step, b, n)
SELECT a.name AS entity_name, a.type AS entity_type, neighbours, centrality
FROM (SELECT * FROM ranks JOIN nodes USING (a) WHERE step = 20)
