WITH catalog AS (SELECT DISTINCT asin, related FROM products),
means AS (
  SELECT asin, avg(overall) AS m FROM reviews WHERE overall IS NOT NULL AND NOT isnan(overall) AND asin IN (SELECT asin FROM catalog) GROUP BY 1
), relations AS (SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS targets FROM catalog),
mentions AS (SELECT asin, relation, unnest(targets) AS target FROM relations),
listed AS (SELECT e.asin, relation, avg(m) AS lm FROM mentions e JOIN means t ON e.target = t.asin GROUP BY 1, 2)
SELECT r.asin, r.relation, m AS mean_rating, lm AS related_mean_rating,
  CASE WHEN abs(m - lm) < 1e-12 THEN 0 ELSE m - lm END AS rating_gap
FROM relations r LEFT JOIN means ON r.asin = means.asin LEFT JOIN listed l ON r.asin = l.asin AND r.relation = l.relation
