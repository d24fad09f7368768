SELECT * FROM movies_raw ORDER BY record_no LIMIT 5
