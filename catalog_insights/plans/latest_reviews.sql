-- The latest row of each reviewer and product; NaN is older than numbers, NULL older still.
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime
FROM (SELECT *, row_number() OVER (
        PARTITION BY reviewerID, asin
        ORDER BY CASE WHEN unixReviewTime IS NULL THEN 0 WHEN isnan(unixReviewTime) THEN 1 ELSE 2 END DESC,
                 unixReviewTime DESC NULLS LAST,
                 CASE WHEN overall IS NULL THEN 0 WHEN isnan(overall) THEN 1 ELSE 2 END DESC,
                 overall DESC NULLS LAST, helpful DESC NULLS LAST, reviewText DESC NULLS LAST, summary DESC NULLS LAST,
                 reviewerName DESC NULLS LAST, reviewTime DESC NULLS LAST) AS place
      FROM reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL)
WHERE place = 1
