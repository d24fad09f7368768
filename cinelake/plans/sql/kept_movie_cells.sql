SELECT record_no, id, title, belongs_to_collection, genres, release_date, tagline, vote_average,
       vote_count
FROM movies_raw
