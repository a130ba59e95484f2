-- Per sales-rank category: products, ranked products, best and mean rank.
WITH p AS (SELECT DISTINCT ON (asin) asin, salesRank FROM products),
e AS (SELECT unnest(map_keys(salesRank)) AS k, unnest(map_values(salesRank)) AS v FROM p)
SELECT k AS salesCategory, count(*)::BIGINT AS products, count(v)::BIGINT AS ranked_products,
       min(v) AS min_rank, avg(v) AS mean_rank
FROM e GROUP BY k
