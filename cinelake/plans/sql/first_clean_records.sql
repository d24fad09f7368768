SELECT * FROM {{clean_movies}} QUALIFY record_no = min(record_no) OVER (PARTITION BY id)
