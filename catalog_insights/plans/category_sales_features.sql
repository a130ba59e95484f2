-- Top category and the best (lowest) sales rank entry per product.
WITH p AS (SELECT DISTINCT ON (asin) asin, categories, salesRank FROM products),
e AS (SELECT asin, nullif(categories[1][1], '') AS category,
             list_sort(list_transform(list_filter(map_entries(salesRank), lambda x: x.value IS NOT NULL),
                                      lambda x: {'rank': x.value, 'category': x.key}))[1] AS best
      FROM p)
SELECT asin, category, best.category AS bestSalesCategory, best.rank AS bestSalesRank FROM e
