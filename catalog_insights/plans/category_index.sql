-- Categories numbered from 0, most frequent first, ties in binary order.
WITH p AS (SELECT DISTINCT ON (asin) asin, nullif(categories[1][1], '') AS category FROM products),
c AS (SELECT category, count(*) AS products FROM p WHERE category IS NOT NULL GROUP BY category)
SELECT category, products::BIGINT AS products,
       (row_number() OVER (ORDER BY products DESC, category) - 1)::DOUBLE AS categoryIndex
FROM c
