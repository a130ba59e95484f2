-- The ten other products that most reviewers of a product also reviewed.
WITH p AS (SELECT DISTINCT reviewerID, asin FROM reviews
           WHERE reviewerID IS NOT NULL AND asin IN (SELECT asin FROM products)),
c AS (SELECT a.asin, b.asin AS also_reviewed, count(*) AS shared_reviewers
      FROM p a JOIN p b ON a.reviewerID = b.reviewerID AND a.asin <> b.asin GROUP BY ALL)
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY shared_reviewers DESC, also_reviewed) AS INT) AS rank,
       also_reviewed, shared_reviewers
FROM c QUALIFY rank <= 10
