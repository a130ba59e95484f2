-- Lower-cased titles split at every single space, empty tokens kept.
SELECT DISTINCT ON (asin) asin, string_split(lower(title), ' ') AS titleArray FROM products
