-- Mean and lower median of the non-NULL prices.
WITH p AS (SELECT DISTINCT ON (asin) asin, price FROM products),
v AS (SELECT price, row_number() OVER (ORDER BY price) AS rn, count(*) OVER () AS n FROM p WHERE price IS NOT NULL)
SELECT (SELECT count(price) FROM p)::BIGINT AS priced_products, (SELECT avg(price) FROM p) AS mean_price,
       (SELECT min(price) FROM v WHERE rn * 2 >= n) AS lower_median_price
