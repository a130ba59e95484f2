-- Per present rating: review rows, texts, and mean and quartiles of words per text.
WITH t AS (SELECT CASE WHEN isnan(overall) THEN NULL ELSE overall END AS overall,
                  len(regexp_extract_all(reviewText, '[^ \t\n\r\f]+'))::DOUBLE AS words
           FROM reviews)
SELECT overall, count(*)::BIGINT AS reviews, count(words)::BIGINT AS texts, avg(words) AS mean_words,
       quantile_cont(words, 0.25) AS q25_words, quantile_cont(words, 0.5) AS q50_words,
       quantile_cont(words, 0.75) AS q75_words
FROM t GROUP BY overall
