WITH votes AS {{stream_movie_votes}}
SELECT movie_id, f.title, v.vote_count AS n_users, v.vote_average AS mean_rating, score,
       row_number() OVER (ORDER BY round(score, 9) DESC, movie_id) AS place,
       f.vote_average
FROM {{weighted_scores:votes}} v
LEFT JOIN {{linked_films}} f USING (movie_id)
WHERE v.vote_count >= min_votes
