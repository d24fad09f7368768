SELECT export_date,
       count(*) AS n_rows,
       count(*) FILTER (is_missing) AS n_missing,
       count(*) FILTER (NOT is_missing AND rating NOT BETWEEN 0.5 AND 5) AS n_off_scale,
       count(*) FILTER (NOT is_missing AND rating BETWEEN 0.5 AND 5) AS n_usable,
       count(*) FILTER (rated_at IS NULL) AS n_undated,
       count(*) FILTER (rated_at < epoch(export_date - 1)) AS n_late,
       count(*) FILTER (arrival > 1) AS n_redelivered
FROM (
    SELECT *,
           user_id IS NULL OR movie_id IS NULL OR rating IS NULL AS is_missing,
           row_number() OVER (
               PARTITION BY user_id, movie_id, rating, rated_at ORDER BY export_date
           ) AS arrival
    FROM ratings
)
GROUP BY export_date
