-- Count, mean, std, min, linear quartiles and max of each reviewer profile measure.
WITH v AS (SELECT *, regexp_full_match(helpful, '\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]') AS ok,
                  TRY_CAST(regexp_extract(helpful, '\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]', 1) AS BIGINT) AS h,
                  TRY_CAST(regexp_extract(helpful, '\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]', 2) AS BIGINT) AS t
           FROM reviews),
pr AS (SELECT reviewerID, asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS o,
       CASE WHEN ok AND h IS NOT NULL AND t IS NOT NULL THEN h END AS hv,
       CASE WHEN ok AND h IS NOT NULL AND t IS NOT NULL THEN t END AS tv,
       CASE WHEN regexp_full_match(right(reviewTime, 4), '[0-9]{4}') THEN right(reviewTime, 4)::INTEGER END AS yr
       FROM v),
prof AS (SELECT count(asin)::DOUBLE AS number_products_rated, avg(o) AS avg_ratings, min(yr)::DOUBLE AS reviewing_since,
       sum(hv)::DOUBLE AS helpful_votes, sum(tv)::DOUBLE AS total_votes
       FROM pr WHERE reviewerID IS NOT NULL GROUP BY reviewerID),
l AS (UNPIVOT prof ON number_products_rated, avg_ratings, reviewing_since, helpful_votes, total_votes INTO NAME measure VALUE value),
m AS (SELECT unnest(['number_products_rated', 'avg_ratings', 'reviewing_since', 'helpful_votes', 'total_votes']) AS measure)
SELECT m.measure, count(value)::BIGINT AS count, round_even(avg(value), 2) AS mean, round_even(stddev_samp(value), 2) AS std,
       round_even(min(value), 2) AS min, round_even(quantile_cont(value, 0.25), 2) AS q25,
       round_even(quantile_cont(value, 0.5), 2) AS q50, round_even(quantile_cont(value, 0.75), 2) AS q75,
       round_even(max(value), 2) AS max
FROM m LEFT JOIN l USING (measure) GROUP BY m.measure
