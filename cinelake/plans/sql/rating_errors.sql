WITH folds AS {{kfold_split}},
training AS (SELECT * FROM range(4) AS models(model) JOIN folds ON fold != model),
fitted AS {{biased_ratings:training}},
misses AS (
    SELECT fold, global_mean + coalesce(user_bias, 0) + coalesce(movie_bias, 0) AS score,
           rating - if(score < 1, 1, if(score > 5, 5, score)) AS miss
    FROM folds
    LEFT JOIN (SELECT model AS fold, max(global_mean) AS global_mean FROM fitted GROUP BY ALL)
        USING (fold)
    LEFT JOIN (SELECT model AS fold, user_id, max(user_bias) AS user_bias FROM fitted GROUP BY ALL)
        USING (fold, user_id)
    LEFT JOIN (SELECT model AS fold, movie_id, max(movie_bias) AS movie_bias FROM fitted GROUP BY ALL)
        USING (fold, movie_id)
),
errors AS (
    SELECT model::VARCHAR AS fold, count(misses.fold) AS n_ratings,
           sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
    FROM range(4) AS models(model) LEFT JOIN misses ON misses.fold = model
    GROUP BY model
)
SELECT * FROM errors
UNION ALL
SELECT 'mean', NULL, avg(rmse), avg(mae) FROM errors
UNION ALL
SELECT 'std', NULL, stddev_pop(rmse), stddev_pop(mae) FROM errors
