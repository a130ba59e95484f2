-- Per catalogue product and review year: review rows, present ratings and their mean.
WITH r AS (SELECT asin,
                  CASE WHEN regexp_full_match(right(reviewTime, 4), '[0-9]{4}') THEN right(reviewTime, 4)::INTEGER END AS review_year,
                  CASE WHEN isnan(overall) THEN NULL ELSE overall END AS o
           FROM reviews WHERE asin IN (SELECT asin FROM products))
SELECT asin, review_year, count(*)::BIGINT AS reviews, count(o)::BIGINT AS rated_reviews, avg(o) AS mean_rating
FROM r GROUP BY asin, review_year
