-- Length and mean known price of each product's also-bought list.
WITH p AS (SELECT DISTINCT ON (asin) asin, price, related FROM products),
l AS (SELECT asin, related['also_bought'] AS lst FROM p),
m AS (SELECT l.asin, avg(q.price) AS meanPriceAlsoBought
      FROM (SELECT asin, unnest(lst) AS t FROM l) l JOIN p q ON q.asin = l.t AND q.price IS NOT NULL GROUP BY l.asin)
SELECT l.asin, m.meanPriceAlsoBought, len(l.lst)::BIGINT AS countAlsoBought FROM l LEFT JOIN m USING (asin)
