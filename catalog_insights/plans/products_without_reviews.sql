-- Catalogue products no review names.
SELECT DISTINCT ON (asin) asin, title, price FROM products
WHERE asin NOT IN (SELECT asin FROM reviews WHERE asin IS NOT NULL)
