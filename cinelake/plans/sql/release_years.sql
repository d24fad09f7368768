SELECT record_no, year(release_date)::INTEGER AS release_year FROM {{clean_movies}}
