SELECT record_no, belongs_to_collection FROM {{clean_movies}}
