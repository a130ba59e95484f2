-- Six-part data-quality report as one row of maps and flags.
WITH p AS (SELECT DISTINCT ON (asin) * FROM products),
rc AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE reviewerID IS NULL) AS reviewerID, count(*) FILTER (WHERE asin IS NULL) AS asin,
  count(*) FILTER (WHERE reviewerName IS NULL) AS reviewerName, count(*) FILTER (WHERE helpful IS NULL) AS helpful,
  count(*) FILTER (WHERE reviewText IS NULL) AS reviewText, count(*) FILTER (WHERE overall IS NULL OR isnan(overall)) AS overall,
  count(*) FILTER (WHERE summary IS NULL) AS summary, count(*) FILTER (WHERE unixReviewTime IS NULL OR isnan(unixReviewTime)) AS unixReviewTime,
  count(*) FILTER (WHERE reviewTime IS NULL) AS reviewTime FROM reviews),
pc AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE asin IS NULL) AS asin, count(*) FILTER (WHERE title IS NULL) AS title,
  count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price, count(*) FILTER (WHERE categories IS NULL) AS categories,
  count(*) FILTER (WHERE salesRank IS NULL) AS salesRank, count(*) FILTER (WHERE related IS NULL) AS related,
  count(*) FILTER (WHERE brand IS NULL) AS brand, count(*) FILTER (WHERE description IS NULL) AS description FROM p),
lr AS (UNPIVOT rc ON reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime INTO NAME k VALUE missing),
lp AS (UNPIVOT pc ON asin, title, price, categories, salesRank, related, brand, description INTO NAME k VALUE missing),
q1r AS (SELECT map_from_entries(list({'k': k, 'v': round_even(100.0 * missing / nullif(n, 0), 2)::DOUBLE})) AS m FROM lr),
q1p AS (SELECT map_from_entries(list({'k': k, 'v': round_even(100.0 * missing / nullif(n, 0), 2)::DOUBLE})) AS m FROM lp),
o AS (SELECT p.price AS x, r.overall AS y FROM reviews r JOIN p USING (asin)
      WHERE p.price IS NOT NULL AND r.overall IS NOT NULL AND NOT isnan(r.overall)),
q2 AS (SELECT CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN round_even(corr(x, y), 2) END AS v FROM o),
q3 AS (SELECT map_from_entries([
          {'k': 'mean', 'v': round_even(avg(price), 2)}, {'k': 'std', 'v': round_even(stddev_samp(price), 2)},
          {'k': '50%', 'v': round_even(quantile_cont(price, 0.5), 2)}, {'k': 'min', 'v': round_even(min(price), 2)},
          {'k': 'max', 'v': round_even(max(price), 2)}]) AS m FROM p),
l AS (SELECT split_part(regexp_replace(coalesce(categories[1][1], ''), '[^A-Za-z0-9 \t\n\x0B\f\r:&,#;-]', '', 'g'), ',', 1) AS cut FROM p),
lc AS (SELECT CASE cut WHEN 'Patio' THEN 'Patio, Lawn & Garden' WHEN 'Clothing' THEN 'Clothing, Shoes & Jewelry'
           WHEN 'Childrens Music' THEN 'Children''s Music' WHEN 'Arts' THEN 'Arts, Crafts & Sewing' ELSE cut END AS c,
           count(*)::BIGINT AS n FROM l GROUP BY 1),
q4 AS (SELECT map_from_entries(list({'k': c, 'v': n})) AS m FROM lc),
rel AS (SELECT unnest(map_values(related)) AS lst FROM p),
e AS (SELECT unnest(lst) AS t FROM rel)
SELECT q1p.m AS q1_products, q1r.m AS q1_reviews, q2.v AS q2, q3.m AS q3, q4.m AS q4,
       (EXISTS (SELECT 1 FROM reviews WHERE asin IS NULL OR asin NOT IN (SELECT asin FROM products)))::INTEGER AS q5,
       (EXISTS (SELECT 1 FROM e WHERE t IS NULL OR t NOT IN (SELECT asin FROM products)))::INTEGER AS q6
FROM q1p, q1r, q2, q3, q4
