-- Reviews, votes and helpful share per present rating.
WITH v AS (SELECT *, regexp_full_match(helpful, '\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]') AS ok,
                  TRY_CAST(regexp_extract(helpful, '\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]', 1) AS BIGINT) AS h,
                  TRY_CAST(regexp_extract(helpful, '\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]', 2) AS BIGINT) AS t
           FROM reviews),
pr AS (SELECT reviewerID, asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS o,
       CASE WHEN ok AND h IS NOT NULL AND t IS NOT NULL THEN h END AS hv,
       CASE WHEN ok AND h IS NOT NULL AND t IS NOT NULL THEN t END AS tv,
       CASE WHEN regexp_full_match(right(reviewTime, 4), '[0-9]{4}') THEN right(reviewTime, 4)::INTEGER END AS yr
       FROM v)
SELECT o AS overall, count(*)::BIGINT AS reviews, sum(hv)::BIGINT AS helpful_votes, sum(tv)::BIGINT AS total_votes,
       CASE WHEN sum(tv) <> 0 THEN sum(hv)::DOUBLE / sum(tv) END AS helpful_share
FROM pr GROUP BY o
