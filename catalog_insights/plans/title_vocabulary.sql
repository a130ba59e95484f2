-- Tokens seen at least 100 times in the titles of products that have a top category.
WITH p AS (SELECT DISTINCT ON (asin) asin, title, categories FROM products),
t AS (SELECT unnest(string_split(lower(coalesce(title, 'unknown')), ' ')) AS word
      FROM p WHERE nullif(categories[1][1], '') IS NOT NULL)
SELECT word, count(*)::BIGINT AS occurrences FROM t GROUP BY word HAVING count(*) >= 100
