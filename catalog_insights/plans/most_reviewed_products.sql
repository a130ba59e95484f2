-- Ten most reviewed product keys and whether each is in the catalogue.
WITH c AS (SELECT asin, count(*) AS reviews FROM reviews WHERE asin IS NOT NULL GROUP BY asin),
t AS (SELECT asin, reviews, row_number() OVER (ORDER BY reviews DESC, asin) AS rank FROM c)
SELECT rank::INTEGER AS rank, asin, reviews::BIGINT AS reviews, asin IN (SELECT asin FROM products) AS in_catalog
FROM t WHERE rank <= 10
