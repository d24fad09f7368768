WITH shapes(table_name, n_cols, n_rows, filled) AS (
    SELECT 'raw_movies', 24, count(*), sum(list_count([*COLUMNS(* EXCLUDE (record_no))]))
    FROM movies_raw
    UNION ALL
    SELECT 'clean_movies', 8, count(*),
           5 * count(*) + count(title) + count(tagline) + count(belongs_to_collection)
    FROM {{clean_movies}}
    UNION ALL
    SELECT 'raw_ratings', 4, count(*),
           count(user_id) + count(movie_id) + count(rating) + count(rated_at)
    FROM ratings
    UNION ALL
    SELECT 'clean_ratings', 3, count(*), count(user_id) + count(movie_id) + count(rating)
    FROM ratings
)
SELECT table_name, n_rows, n_cols, n_rows * n_cols AS n_cells,
       (n_rows * n_cols - coalesce(filled, 0))::BIGINT AS n_null_cells
FROM shapes
