-- Distinct sources and mentions per (target, relation) for catalogue targets.
WITH p AS (SELECT DISTINCT ON (asin) asin, related FROM products),
l AS (SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS lst FROM p),
e AS (SELECT asin, relation, unnest(lst) AS target FROM l)
SELECT target, relation, count(DISTINCT asin)::BIGINT AS sources, count(*)::BIGINT AS mentions
FROM e WHERE target IN (SELECT asin FROM products) GROUP BY target, relation
