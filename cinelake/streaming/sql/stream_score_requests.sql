WITH model AS {{rating_biases}}
SELECT * EXCLUDE (score), if(score < 1, 1, if(score > 5, 5, score)) AS estimate
FROM (
    SELECT request_id, user_id, movie_id,
           u.id IS NOT NULL AS known_user,
           m.id IS NOT NULL AS known_movie,
           (SELECT max(global_mean) FROM model) + coalesce(u.bias, 0) + coalesce(m.bias, 0) AS score
    FROM prediction_requests
    LEFT JOIN model u ON u.kind = 'user' AND u.id = user_id
    LEFT JOIN model m ON m.kind = 'item' AND m.id = movie_id
)
