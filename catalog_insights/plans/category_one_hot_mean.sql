-- Share of categorised products in each category, by category position.
WITH p AS (SELECT DISTINCT ON (asin) asin, nullif(categories[1][1], '') AS category FROM products),
c AS (SELECT category, count(*) AS products FROM p WHERE category IS NOT NULL GROUP BY category)
SELECT (row_number() OVER (ORDER BY products DESC, category) - 1)::INTEGER AS position, category,
       products / sum(products) OVER () AS mean
FROM c
