-- Summary record of the imputed prices and titles.
WITH p AS (SELECT DISTINCT ON (asin) asin, price, title FROM products),
v AS (SELECT price, row_number() OVER (ORDER BY price) AS rn, count(*) OVER () AS n FROM p WHERE price IS NOT NULL),
s AS (SELECT (SELECT avg(price) FROM p) AS mean_price, (SELECT min(price) FROM v WHERE rn * 2 >= n) AS med),
f AS (SELECT coalesce(price, s.mean_price) AS a, coalesce(price, s.med) AS b, coalesce(title, 'unknown') AS t FROM p, s)
SELECT count(*)::BIGINT AS count_total, avg(a) AS mean_meanImputedPrice, var_samp(a) AS variance_meanImputedPrice,
       count(*) FILTER (WHERE a IS NULL)::BIGINT AS numNulls_meanImputedPrice,
       avg(b) AS mean_medianImputedPrice, var_samp(b) AS variance_medianImputedPrice,
       count(*) FILTER (WHERE b IS NULL)::BIGINT AS numNulls_medianImputedPrice,
       count(*) FILTER (WHERE t = 'unknown')::BIGINT AS numUnknowns_unknownImputedTitle
FROM f
