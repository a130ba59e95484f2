-- Summary record of categories and sales ranks.
WITH p AS (SELECT DISTINCT ON (asin) asin, categories, salesRank FROM products),
c AS (SELECT nullif(categories[1][1], '') AS category, salesRank FROM p),
e AS (SELECT unnest(map_keys(salesRank)) AS k, unnest(map_values(salesRank)) AS v FROM p)
SELECT (SELECT count(*) FROM c)::BIGINT AS count_total,
       (SELECT avg(v) FROM e) AS mean_bestSalesRank,
       (SELECT var_samp(v) FROM e) AS variance_bestSalesRank,
       (SELECT count(*) FILTER (WHERE category IS NULL) FROM c)::BIGINT AS numNulls_category,
       (SELECT count(DISTINCT category) FROM c)::BIGINT AS countDistinct_category,
       (SELECT count(*) FILTER (WHERE salesRank IS NULL OR cardinality(salesRank) = 0) FROM c)::BIGINT AS numNulls_bestSalesCategory,
       (SELECT count(DISTINCT k) FROM e)::BIGINT AS countDistinct_bestSalesCategory
