WITH training AS (SELECT 0 AS model, * FROM {{usable_ratings}}),
fitted AS {{biased_ratings:training}}
SELECT 'user' AS kind, user_id AS id, count(*) AS n_ratings, max(user_bias) AS bias,
       max(global_mean) AS global_mean
FROM fitted GROUP BY user_id
UNION ALL
SELECT 'item', movie_id, count(*), max(movie_bias), max(global_mean) FROM fitted GROUP BY movie_id
