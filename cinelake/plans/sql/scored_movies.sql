WITH movies AS {{clean_movies}}
SELECT * FROM {{weighted_scores:movies}}
