SELECT record_no, genres FROM {{clean_movies}}
