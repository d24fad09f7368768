SELECT movie_id, count(*) AS vote_count, avg(rating) AS vote_average, max(rated_at) AS last_rated_at
FROM {{merge_rating_exports}}
GROUP BY movie_id
