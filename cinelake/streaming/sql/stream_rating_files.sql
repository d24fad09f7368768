SELECT DISTINCT user_id, movie_id, rating, rated_at
FROM {{delivered_ratings}}
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
  AND rating BETWEEN 0.5 AND 5
