-- Products per cleaned top-level label.
WITH p AS (SELECT DISTINCT ON (asin) asin, categories FROM products),
l AS (SELECT split_part(regexp_replace(coalesce(categories[1][1], ''), '[^A-Za-z0-9 \t\n\x0B\f\r:&,#;-]', '', 'g'), ',', 1) AS cut FROM p)
SELECT CASE cut WHEN 'Patio' THEN 'Patio, Lawn & Garden' WHEN 'Clothing' THEN 'Clothing, Shoes & Jewelry'
           WHEN 'Childrens Music' THEN 'Children''s Music' WHEN 'Arts' THEN 'Arts, Crafts & Sewing' ELSE cut END AS category,
       count(*)::BIGINT AS count
FROM l GROUP BY 1
