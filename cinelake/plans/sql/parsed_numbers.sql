SELECT record_no, id, vote_average, vote_count FROM {{typed_cells:movies_raw}}
