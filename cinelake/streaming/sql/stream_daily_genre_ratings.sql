SELECT rating_day, genre, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT DISTINCT * EXCLUDE (export_date) FROM {{dated_ratings}})
JOIN {{film_genres}} USING (movie_id)
GROUP BY ALL
