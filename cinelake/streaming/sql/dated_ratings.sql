SELECT *, DATE '1970-01-01' + (rated_at // 86400)::INTEGER AS rating_day
FROM {{usable_ratings}}
WHERE rated_at >= 0 AND rated_at < epoch(DATE '2100-01-01')
