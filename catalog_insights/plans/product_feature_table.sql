-- One row per product with its rating, category, sales-rank, neighbour-price and imputed columns.
WITH p AS (SELECT DISTINCT ON (asin) asin, title, price, categories, salesRank, related FROM products),
r AS (SELECT asin, avg(o) AS meanRating, count(o)::BIGINT AS countRating
      FROM (SELECT asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS o FROM reviews WHERE asin IS NOT NULL)
      GROUP BY asin),
c AS (SELECT asin, nullif(categories[1][1], '') AS category,
             list_sort(list_transform(list_filter(map_entries(salesRank), lambda x: x.value IS NOT NULL),
                                      lambda x: {'rank': x.value, 'category': x.key}))[1] AS best
      FROM p),
l AS (SELECT asin, related['also_viewed'] AS lst FROM p),
m AS (SELECT l.asin, avg(q.price) AS meanPriceAlsoViewed
      FROM (SELECT asin, unnest(lst) AS t FROM l) l JOIN p q ON q.asin = l.t AND q.price IS NOT NULL GROUP BY l.asin),
v AS (SELECT price, row_number() OVER (ORDER BY price) AS rn, count(*) OVER () AS n FROM p WHERE price IS NOT NULL),
s AS (SELECT (SELECT avg(price) FROM p) AS mean_price, (SELECT min(price) FROM v WHERE rn * 2 >= n) AS med)
SELECT p.asin, r.meanRating, r.countRating, c.category, c.best.category AS bestSalesCategory, c.best.rank AS bestSalesRank,
       m.meanPriceAlsoViewed, len(l.lst)::BIGINT AS countAlsoViewed,
       coalesce(p.price, s.mean_price) AS meanImputedPrice, coalesce(p.price, s.med) AS medianImputedPrice,
       coalesce(p.title, 'unknown') AS unknownImputedTitle
FROM p CROSS JOIN s LEFT JOIN r ON r.asin = p.asin JOIN c ON c.asin = p.asin JOIN l ON l.asin = p.asin
LEFT JOIN m ON m.asin = p.asin
