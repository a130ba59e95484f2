-- Review rows delivered more than once, with their number of copies.
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime, count(*)::BIGINT AS copies
FROM reviews GROUP BY ALL HAVING count(*) > 1
