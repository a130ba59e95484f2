-- Related-list elements that are NULL or name no product.
WITH p AS (SELECT DISTINCT ON (asin) asin, related FROM products),
l AS (SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS lst FROM p),
e AS (SELECT asin, relation, unnest(lst) AS target FROM l)
SELECT asin, relation, target, count(*)::BIGINT AS occurrences FROM e
WHERE target IS NULL OR target NOT IN (SELECT asin FROM products)
GROUP BY asin, relation, target
