-- Texts that at least two reviewers posted, compared in lower case with single blanks.
WITH r AS (SELECT DISTINCT * FROM reviews WHERE reviewerID IS NOT NULL),
t AS (SELECT trim(regexp_replace(lower(reviewText), '[ \t\n\r]+', ' ', 'g')) AS text, reviewerID, asin,
             CASE WHEN NOT isnan(overall) THEN overall END AS rating FROM r)
SELECT text, count(DISTINCT reviewerID) AS reviewers, count(DISTINCT asin) AS products, count(*) AS reviews, avg(rating) AS mean_rating
FROM t WHERE text <> '' GROUP BY text HAVING count(DISTINCT reviewerID) > 1
