SELECT count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_items,
       count(*) AS n_ratings,
       count(DISTINCT (user_id, movie_id)) AS n_pairs,
       (SELECT count(*) FROM ratings) - count(*) AS n_dropped,
       avg(rating) AS global_mean,
       n_pairs / nullif(n_users * n_items, 0) AS density
FROM {{usable_ratings}}
