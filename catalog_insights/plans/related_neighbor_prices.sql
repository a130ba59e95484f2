-- Per product and relation: listed, known and mean known price.
WITH p AS (SELECT DISTINCT ON (asin) asin, price, related FROM products),
l AS (SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS lst FROM p),
e AS (SELECT asin, relation, unnest(lst) AS target FROM l),
k AS (SELECT e.asin, e.relation, count(*) AS known, avg(q.price) AS mean_price FROM e JOIN p q ON q.asin = e.target GROUP BY 1, 2)
SELECT l.asin, l.relation, coalesce(len(l.lst), 0)::BIGINT AS listed, coalesce(k.known, 0)::BIGINT AS known, k.mean_price
FROM l LEFT JOIN k ON k.asin = l.asin AND k.relation = l.relation
