SELECT user_id, movie_id, rating FROM {{delivered_ratings}}
