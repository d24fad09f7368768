SELECT movie_id, unnest(list_distinct(genres)) AS genre FROM {{linked_films}}
