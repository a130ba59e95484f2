-- Percent missing (NULL, or NaN in double columns) per column of both tables.
WITH r AS (SELECT * FROM reviews), p AS (SELECT DISTINCT ON (asin) * FROM products),
rc AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE reviewerID IS NULL) AS reviewerID, count(*) FILTER (WHERE asin IS NULL) AS asin,
  count(*) FILTER (WHERE reviewerName IS NULL) AS reviewerName, count(*) FILTER (WHERE helpful IS NULL) AS helpful,
  count(*) FILTER (WHERE reviewText IS NULL) AS reviewText, count(*) FILTER (WHERE overall IS NULL OR isnan(overall)) AS overall,
  count(*) FILTER (WHERE summary IS NULL) AS summary, count(*) FILTER (WHERE unixReviewTime IS NULL OR isnan(unixReviewTime)) AS unixReviewTime,
  count(*) FILTER (WHERE reviewTime IS NULL) AS reviewTime FROM r),
pc AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE asin IS NULL) AS asin, count(*) FILTER (WHERE title IS NULL) AS title,
  count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price, count(*) FILTER (WHERE categories IS NULL) AS categories,
  count(*) FILTER (WHERE salesRank IS NULL) AS salesRank, count(*) FILTER (WHERE related IS NULL) AS related,
  count(*) FILTER (WHERE brand IS NULL) AS brand, count(*) FILTER (WHERE description IS NULL) AS description FROM p),
lr AS (UNPIVOT rc ON reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime INTO NAME column_name VALUE missing),
lp AS (UNPIVOT pc ON asin, title, price, categories, salesRank, related, brand, description INTO NAME column_name VALUE missing)
SELECT 'reviews' AS table_name, column_name, round_even(100.0 * missing / nullif(n, 0), 2)::DOUBLE AS percent_missing FROM lr
UNION ALL
SELECT 'products', column_name, round_even(100.0 * missing / nullif(n, 0), 2)::DOUBLE FROM lp
