-- Per reviewed product key: rows, distinct reviewers and repeat reviewers.
WITH pr AS (SELECT asin, reviewerID, count(*) AS n FROM reviews WHERE asin IS NOT NULL GROUP BY asin, reviewerID)
SELECT asin, sum(n)::BIGINT AS review_rows, count(reviewerID)::BIGINT AS reviewers,
       count(*) FILTER (WHERE reviewerID IS NOT NULL AND n > 1)::BIGINT AS repeat_reviewers
FROM pr GROUP BY asin
