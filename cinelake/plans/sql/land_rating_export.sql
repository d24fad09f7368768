SELECT f.file_name,
       count(r.file_name) AS n_records,
       count(r.file_name) FILTER (
           user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL
       ) AS n_incomplete,
       count(DISTINCT user_id) AS n_users,
       min(rated_at) AS first_rated_at,
       max(rated_at) AS last_rated_at
FROM rating_files f
LEFT JOIN {{delivered_ratings}} r ON r.file_name = f.file_name
GROUP BY f.file_name
