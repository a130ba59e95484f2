-- Per reviewer: mean of (rating - the product's mean rating) over rated reviews of catalogue products.
WITH r AS (SELECT reviewerID, asin, overall AS o FROM reviews
           WHERE reviewerID IS NOT NULL AND asin IN (SELECT asin FROM products)
             AND overall IS NOT NULL AND NOT isnan(overall)),
m AS (SELECT asin, avg(o) AS pm FROM r GROUP BY asin)
SELECT reviewerID, count(*)::BIGINT AS rated_reviews, avg(o - pm) AS mean_bias
FROM r JOIN m USING (asin) GROUP BY reviewerID
