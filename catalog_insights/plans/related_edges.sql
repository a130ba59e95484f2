-- One row per related-list element with its 1-based position.
WITH p AS (SELECT DISTINCT ON (asin) asin, related FROM products),
l AS (SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS lst FROM p)
SELECT asin, relation, (i)::INTEGER AS position, lst[i] AS target
FROM l, range(1, len(lst) + 1) AS r(i)
