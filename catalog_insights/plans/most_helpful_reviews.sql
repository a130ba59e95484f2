-- The ten reviews of each catalogue product with most helpful votes.
WITH r AS (SELECT DISTINCT * FROM reviews),
v AS (SELECT asin, reviewerID, CASE WHEN NOT isnan(overall) THEN overall END AS overall, summary, reviewText,
             try_cast(regexp_extract(helpful, '^\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]$', 1) AS BIGINT) AS helpful_votes,
             try_cast(regexp_extract(helpful, '^\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]$', 2) AS BIGINT) AS total_votes
      FROM r WHERE asin IN (SELECT asin FROM products))
SELECT asin, CAST(row_number() OVER (
           PARTITION BY asin ORDER BY helpful_votes DESC, total_votes, reviewerID NULLS FIRST, overall NULLS FIRST,
                                      summary NULLS FIRST, reviewText NULLS FIRST) AS INT) AS rank,
       reviewerID, overall, helpful_votes, total_votes, summary, reviewText
FROM v WHERE helpful_votes > 0 AND total_votes IS NOT NULL
QUALIFY rank <= 10
