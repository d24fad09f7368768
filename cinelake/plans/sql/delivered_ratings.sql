SELECT file_name,
       {{cell_integer:user_cell}} AS user_id,
       {{cell_integer:movie_cell}} AS movie_id,
       {{cell_number:rating_cell}} AS rating,
       {{cell_integer:time_cell}} AS rated_at
FROM (
    SELECT file_name, cells[1] AS user_cell, cells[2] AS movie_cell, cells[3] AS rating_cell,
           cells[4] AS time_cell
    FROM {{csv_records:rating_files}}
    WHERE record_pos > 0
)
