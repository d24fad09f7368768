SELECT record_no, id, title, belongs_to_collection, genres, release_date, tagline, tagline_tokens,
       vote_average, vote_count
FROM {{typed_cells:movies_raw}}
WHERE id IS NOT NULL AND release_date IS NOT NULL
  AND vote_average IS NOT NULL AND vote_count IS NOT NULL
