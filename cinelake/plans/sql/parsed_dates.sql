SELECT record_no, release_date FROM {{typed_cells:movies_raw}}
