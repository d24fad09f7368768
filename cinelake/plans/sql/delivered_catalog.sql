SELECT row_number() OVER (ORDER BY file_name, record_pos) AS record_no, *
FROM {{delivered_movie_records}}
