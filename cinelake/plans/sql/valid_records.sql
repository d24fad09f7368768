SELECT record_no, id, release_date, vote_average, vote_count FROM {{clean_movies}}
