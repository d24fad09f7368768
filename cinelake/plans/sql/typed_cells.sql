-- A table of movie records with the eight kept cells cleaned.
SELECT * REPLACE (
           {{cell_integer:id}} AS id,
           {{cell_collection:belongs_to_collection}} AS belongs_to_collection,
           {{cell_genres:genres}} AS genres,
           {{cell_date:release_date}} AS release_date,
           {{cell_number:vote_average}} AS vote_average,
           {{cell_integer:vote_count}} AS vote_count
       ),
       coalesce(string_split(replace(tagline, '''', '_'), ' '), []) AS tagline_tokens
FROM $input
