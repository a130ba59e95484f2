-- Per top category and UTC review month: review rows, rated reviews and mean rating.
WITH p AS (SELECT DISTINCT ON (asin) asin, nullif(categories[1][1], '') AS category FROM products),
r AS (SELECT asin,
             date_trunc('month', CASE WHEN NOT isnan(unixReviewTime)
                                      THEN DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) END) AS review_month,
             CASE WHEN isnan(overall) THEN NULL ELSE overall END AS o
      FROM reviews WHERE asin IS NOT NULL)
SELECT p.category, r.review_month::DATE AS review_month, count(*)::BIGINT AS reviews, count(o)::BIGINT AS rated_reviews,
       avg(o) AS mean_rating
FROM r JOIN p USING (asin) GROUP BY p.category, r.review_month
