-- Mean and count of present ratings for every distinct product.
WITH p AS (SELECT DISTINCT asin FROM products),
r AS (SELECT asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS o FROM reviews WHERE asin IS NOT NULL),
g AS (SELECT asin, avg(o) AS meanRating, count(o) AS countRating FROM r GROUP BY asin)
SELECT p.asin, g.meanRating, g.countRating::BIGINT AS countRating FROM p LEFT JOIN g USING (asin)
