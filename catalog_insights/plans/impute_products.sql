-- Prices filled with the mean and the lower median, titles with 'unknown'.
WITH p AS (SELECT DISTINCT ON (asin) asin, price, title FROM products),
v AS (SELECT price, row_number() OVER (ORDER BY price) AS rn, count(*) OVER () AS n FROM p WHERE price IS NOT NULL),
s AS (SELECT (SELECT avg(price) FROM p) AS mean_price, (SELECT min(price) FROM v WHERE rn * 2 >= n) AS med)
SELECT asin, coalesce(price, s.mean_price) AS meanImputedPrice, coalesce(price, s.med) AS medianImputedPrice,
       coalesce(title, 'unknown') AS unknownImputedTitle
FROM p, s
