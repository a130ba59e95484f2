-- Keys absent from the catalogue with their review rows and related-list mentions.
WITH p AS (SELECT DISTINCT ON (asin) asin, related FROM products),
rv AS (SELECT asin, count(*) AS review_rows FROM reviews WHERE asin IS NOT NULL GROUP BY asin),
l AS (SELECT unnest(map_values(related)) AS lst FROM p),
e AS (SELECT unnest(lst) AS asin FROM l),
rl AS (SELECT asin, count(*) AS related_mentions FROM e WHERE asin IS NOT NULL GROUP BY asin),
k AS (SELECT asin FROM rv UNION SELECT asin FROM rl)
SELECT k.asin, coalesce(rv.review_rows, 0)::BIGINT AS review_rows, coalesce(rl.related_mentions, 0)::BIGINT AS related_mentions
FROM k LEFT JOIN rv USING (asin) LEFT JOIN rl USING (asin)
WHERE k.asin NOT IN (SELECT asin FROM products)
