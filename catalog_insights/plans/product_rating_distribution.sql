-- Star histogram of each reviewed catalogue product.
SELECT asin,
  count(*) FILTER (WHERE overall = 1)::BIGINT AS stars_1, count(*) FILTER (WHERE overall = 2)::BIGINT AS stars_2,
  count(*) FILTER (WHERE overall = 3)::BIGINT AS stars_3, count(*) FILTER (WHERE overall = 4)::BIGINT AS stars_4,
  count(*) FILTER (WHERE overall = 5)::BIGINT AS stars_5
FROM reviews WHERE asin IN (SELECT asin FROM products) GROUP BY asin
