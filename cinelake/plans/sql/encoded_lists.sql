SELECT record_no, to_json(genres)::VARCHAR AS genres_text,
       to_json(tagline_tokens)::VARCHAR AS tokens_text
FROM {{clean_movies}}
