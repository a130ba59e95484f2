-- Count, mean, std, linear median, min and max of the non-NULL prices.
WITH p AS (SELECT DISTINCT ON (asin) asin, price FROM products)
SELECT count(price)::BIGINT AS count, round_even(avg(price), 2) AS mean, round_even(stddev_samp(price), 2) AS std,
       round_even(quantile_cont(price, 0.5), 2) AS median, round_even(min(price), 2) AS min, round_even(max(price), 2) AS max
FROM p
