SELECT record_no, tagline_tokens FROM {{clean_movies}}
