-- Per reviewer: first and last review day, active years, distinct products.
WITH d AS (SELECT reviewerID, asin,
                  CASE WHEN NOT isnan(unixReviewTime) THEN DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) END AS day
           FROM reviews WHERE reviewerID IS NOT NULL)
SELECT reviewerID, min(day) AS first_review_date, max(day) AS last_review_date,
       count(DISTINCT year(day))::INTEGER AS active_years, count(DISTINCT asin)::BIGINT AS distinct_products
FROM d GROUP BY reviewerID
