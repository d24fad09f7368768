SELECT * EXCLUDE (adult) FROM {{delivered_movie_records}}
