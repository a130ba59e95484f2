-- Per brand (NULL as one group): products, prices, review rows and ratings.
WITH p AS (SELECT DISTINCT ON (asin) asin, price, brand FROM products),
r AS (SELECT asin, count(*) AS n, count(o) AS rn, sum(o) AS s FROM
        (SELECT asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS o FROM reviews WHERE asin IS NOT NULL) GROUP BY asin)
SELECT brand, count(*)::BIGINT AS products, count(price)::BIGINT AS priced_products, avg(price) AS mean_price,
       coalesce(sum(n), 0)::BIGINT AS reviews, coalesce(sum(rn), 0)::BIGINT AS rated_reviews,
       sum(s) / sum(rn) AS mean_rating
FROM p LEFT JOIN r USING (asin) GROUP BY brand
