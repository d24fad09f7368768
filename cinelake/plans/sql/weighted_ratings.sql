SELECT record_no, id, score FROM {{scored_movies}}
