SELECT file_name, record_pos,
       cells[1] AS adult, cells[2] AS belongs_to_collection, cells[3] AS budget, cells[4] AS genres,
       cells[5] AS homepage, cells[6] AS id, cells[7] AS imdb_id, cells[8] AS original_language,
       cells[9] AS original_title, cells[10] AS overview, cells[11] AS popularity,
       cells[12] AS poster_path, cells[13] AS production_companies,
       cells[14] AS production_countries, cells[15] AS release_date, cells[16] AS revenue,
       cells[17] AS runtime, cells[18] AS spoken_languages, cells[19] AS status,
       cells[20] AS tagline, cells[21] AS title, cells[22] AS video, cells[23] AS vote_average,
       cells[24] AS vote_count
FROM {{csv_records:movie_files}}
WHERE record_pos > 0
