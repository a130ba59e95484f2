-- Summary record of the per-product rating mean and count.
WITH p AS (SELECT DISTINCT asin FROM products),
r AS (SELECT asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS o FROM reviews WHERE asin IS NOT NULL),
g AS (SELECT asin, avg(o) AS m, count(o) AS c FROM r GROUP BY asin),
f AS (SELECT p.asin, g.m, g.c FROM p LEFT JOIN g USING (asin))
SELECT count(*)::BIGINT AS count_total,
       avg(m) AS mean_meanRating, var_samp(m) AS variance_meanRating,
       count(*) FILTER (WHERE m IS NULL)::BIGINT AS numNulls_meanRating,
       avg(c)::DOUBLE AS mean_countRating, var_samp(c)::DOUBLE AS variance_countRating,
       count(*) FILTER (WHERE c IS NULL)::BIGINT AS numNulls_countRating
FROM f
