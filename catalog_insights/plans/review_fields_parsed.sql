-- Parsed review fields: rating without NaN, vote pair, year and timestamp.
WITH v AS (SELECT *, regexp_full_match(helpful, '\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]') AS ok,
                  TRY_CAST(regexp_extract(helpful, '\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]', 1) AS BIGINT) AS h,
                  TRY_CAST(regexp_extract(helpful, '\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]', 2) AS BIGINT) AS t
           FROM reviews)
SELECT reviewerID, asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS overall,
       CASE WHEN ok AND h IS NOT NULL AND t IS NOT NULL THEN h END AS helpful_votes,
       CASE WHEN ok AND h IS NOT NULL AND t IS NOT NULL THEN t END AS total_votes,
       CASE WHEN regexp_full_match(right(reviewTime, 4), '[0-9]{4}') THEN right(reviewTime, 4)::INTEGER END AS review_year,
       CASE WHEN isnan(unixReviewTime) THEN NULL ELSE make_timestamp((unixReviewTime * 1000000)::BIGINT) END AS review_ts
FROM v
