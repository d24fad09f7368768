WITH movies_raw AS MATERIALIZED {{delivered_catalog}}
SELECT unnest([
           'land_movies', 'land_ratings', 'clean_movies', 'clean_ratings',
           'ranking', 'similarity', 'publish'
       ]) AS stage,
       1 AS attempt,
       unnest([n_records, n_ratings, n_clean, n_ratings, n_ranked, n_clean, n_ranked + n_clean])
           AS n_rows
FROM (
    SELECT (SELECT count(*) FROM movies_raw) AS n_records,
           (SELECT count(*) FROM {{clean_ratings}}) AS n_ratings,
           (SELECT count(*) FROM {{clean_movies}}) AS n_clean,
           (SELECT count(*) FROM {{movie_ranking}}) AS n_ranked
)
