-- Product keys delivered in more than one row.
SELECT asin, count(*)::BIGINT AS copies FROM products GROUP BY asin HAVING count(*) > 1
