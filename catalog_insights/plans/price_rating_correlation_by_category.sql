-- Per top category: observations and Pearson correlation of (price, rating).
WITH p AS (SELECT DISTINCT ON (asin) asin, price, nullif(categories[1][1], '') AS category FROM products),
o AS (SELECT p.category, p.price AS x, r.overall AS y FROM reviews r JOIN p USING (asin)
      WHERE p.price IS NOT NULL AND r.overall IS NOT NULL AND NOT isnan(r.overall))
SELECT category, count(*)::BIGINT AS pairs,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM o GROUP BY category
