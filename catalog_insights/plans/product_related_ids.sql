-- All non-NULL related keys of each product, sorted, repeats kept.
WITH p AS (SELECT DISTINCT ON (asin) asin, related FROM products WHERE related IS NOT NULL)
SELECT asin, list_sort(list_filter(flatten(list_transform(map_values(related), lambda x: coalesce(x, []::VARCHAR[]))), lambda x: x IS NOT NULL)) AS ids
FROM p
