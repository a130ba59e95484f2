-- Exact lower deciles of the non-NULL prices.
WITH p AS (SELECT DISTINCT ON (asin) asin, price FROM products),
v AS (SELECT price, row_number() OVER (ORDER BY price) AS rn, count(*) OVER () AS n FROM p WHERE price IS NOT NULL),
q AS (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS k)
SELECT (k / 10.0)::DOUBLE AS quantile, (SELECT min(price) FROM v WHERE v.rn * 10 >= k * v.n) AS price
FROM q WHERE EXISTS (SELECT 1 FROM v)
