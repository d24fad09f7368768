SELECT * EXCLUDE (all_ratings),
       list_transform(
           range(1, 11),
           lambda k: len(list_filter(all_ratings, lambda r: r > (k - 1) / 2 AND r <= k / 2))
       ) AS histogram
FROM (
    SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           avg(rating) AS mean_rating, median(rating) AS median_rating,
           stddev_pop(rating) AS std_rating, list(rating) AS all_ratings
    FROM {{usable_ratings}}
    GROUP BY movie_id
)
