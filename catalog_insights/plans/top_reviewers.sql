-- Ten reviewers with most reviews and their mean rating.
WITH v AS (SELECT *, regexp_full_match(helpful, '\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]') AS ok,
                  TRY_CAST(regexp_extract(helpful, '\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]', 1) AS BIGINT) AS h,
                  TRY_CAST(regexp_extract(helpful, '\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]', 2) AS BIGINT) AS t
           FROM reviews),
pr AS (SELECT reviewerID, asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS o,
       CASE WHEN ok AND h IS NOT NULL AND t IS NOT NULL THEN h END AS hv,
       CASE WHEN ok AND h IS NOT NULL AND t IS NOT NULL THEN t END AS tv,
       CASE WHEN regexp_full_match(right(reviewTime, 4), '[0-9]{4}') THEN right(reviewTime, 4)::INTEGER END AS yr
       FROM v),
prof AS (SELECT reviewerID, count(asin) AS n, avg(o) AS avg_ratings FROM pr WHERE reviewerID IS NOT NULL GROUP BY reviewerID),
t AS (SELECT *, row_number() OVER (ORDER BY n DESC, reviewerID) AS rank FROM prof)
SELECT rank::INTEGER AS rank, reviewerID, n::BIGINT AS number_products_rated, avg_ratings FROM t WHERE rank <= 10
