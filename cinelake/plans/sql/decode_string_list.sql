SELECT id, title, {{cell_legacy_list:genres}} AS genres, {{cell_legacy_list:tagline}} AS tagline_tokens
FROM archived_movies
