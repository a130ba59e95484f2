-- Pearson correlation of (price, rating), one observation per review.
WITH p AS (SELECT DISTINCT ON (asin) asin, price FROM products),
o AS (SELECT p.price AS x, r.overall AS y FROM reviews r JOIN p USING (asin)
      WHERE p.price IS NOT NULL AND r.overall IS NOT NULL AND NOT isnan(r.overall))
SELECT count(*)::BIGINT AS pairs,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN round_even(corr(x, y), 2) END AS correlation
FROM o
