-- Review rows whose asin is NULL or names no product.
SELECT * FROM reviews WHERE asin IS NULL OR asin NOT IN (SELECT asin FROM products)
