SELECT record_no,
       coalesce(lead(record_no) OVER (ORDER BY record_no), min(record_no) OVER ()) AS successor
FROM {{clean_movies}}
