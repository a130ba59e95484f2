-- Summary record of also-viewed counts and mean prices.
WITH p AS (SELECT DISTINCT ON (asin) asin, price, related FROM products),
l AS (SELECT asin, related['also_viewed'] AS lst FROM p),
m AS (SELECT l.asin, avg(q.price) AS mp
      FROM (SELECT asin, unnest(lst) AS t FROM l) l JOIN p q ON q.asin = l.t AND q.price IS NOT NULL GROUP BY l.asin),
f AS (SELECT l.asin, m.mp, len(l.lst) AS c FROM l LEFT JOIN m USING (asin))
SELECT count(*)::BIGINT AS count_total, avg(mp) AS mean_meanPriceAlsoViewed, var_samp(mp) AS variance_meanPriceAlsoViewed,
       count(*) FILTER (WHERE mp IS NULL)::BIGINT AS numNulls_meanPriceAlsoViewed,
       avg(c)::DOUBLE AS mean_countAlsoViewed, var_samp(c)::DOUBLE AS variance_countAlsoViewed,
       count(*) FILTER (WHERE c IS NULL)::BIGINT AS numNulls_countAlsoViewed
FROM f
