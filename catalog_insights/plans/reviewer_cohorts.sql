WITH written AS (
  SELECT reviewerID, CAST(right(reviewTime, 4) AS INT) AS review_year, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r
  FROM reviews WHERE reviewerID IS NOT NULL AND regexp_full_match(right(reviewTime, 4), '[0-9]{4}')
), firsts AS (SELECT reviewerID, min(review_year) AS first_year FROM written GROUP BY 1),
sizes AS (SELECT first_year, count(*) AS reviewers FROM firsts GROUP BY 1)
SELECT first_year, review_year, any_value(reviewers) AS reviewers, count(*) AS reviews, avg(r) AS mean_rating
FROM written JOIN firsts USING (reviewerID) JOIN sizes USING (first_year) GROUP BY 1, 2
