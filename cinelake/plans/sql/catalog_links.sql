SELECT movie_id, {{cell_integer:catalog_id}} AS id FROM movie_links
