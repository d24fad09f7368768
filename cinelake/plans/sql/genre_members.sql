SELECT unnest(list_distinct(genres)) AS genre, * FROM {{clean_movies}}
