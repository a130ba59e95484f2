-- Present and unreadable values per review field.
SELECT 'helpful' AS field, count(helpful)::BIGINT AS present,
       count(*) FILTER (WHERE helpful IS NOT NULL AND NOT regexp_full_match(helpful, '\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]'))::BIGINT AS failed FROM reviews
UNION ALL SELECT 'reviewTime', count(reviewTime), count(*) FILTER (WHERE reviewTime IS NOT NULL AND NOT regexp_full_match(right(reviewTime, 4), '[0-9]{4}')) FROM reviews
UNION ALL SELECT 'overall', count(overall), count(*) FILTER (WHERE isnan(overall)) FROM reviews
UNION ALL SELECT 'unixReviewTime', count(unixReviewTime), count(*) FILTER (WHERE isnan(unixReviewTime)) FROM reviews
