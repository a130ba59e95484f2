-- Reviewer/product pairs with several review rows.
WITH d AS (SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime, count(*) AS c
           FROM reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL GROUP BY ALL)
SELECT reviewerID, asin, sum(c)::BIGINT AS reviews, count(*)::BIGINT AS distinct_rows FROM d
GROUP BY reviewerID, asin HAVING sum(c) > 1
