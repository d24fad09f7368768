SELECT avg(vote_average) AS mean_vote FROM {{clean_movies}}
