SELECT user_id, movie_id, rating FROM ratings WHERE user_id = 1
