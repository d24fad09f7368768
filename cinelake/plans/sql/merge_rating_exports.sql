SELECT user_id, movie_id, rating, rated_at,
       min(export_date) OVER (PARTITION BY user_id, movie_id) AS first_export_date
FROM {{usable_ratings}}
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC
) = 1
