SELECT record_no, array_to_string(genres, ' ') || ' ' || array_to_string(tagline_tokens, ' ') AS text
FROM {{clean_movies}}
