SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share,
       max(user_mean) AS user_mean
FROM (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS user_mean FROM {{usable_ratings}})
JOIN {{film_genres}} USING (movie_id)
GROUP BY user_id, genre
