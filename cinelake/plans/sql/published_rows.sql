SELECT 'movies_ranking' AS table_name, id, title, score FROM {{movie_ranking}}
UNION ALL BY NAME
SELECT 'movies_processing2' AS table_name, * EXCLUDE (record_no) FROM {{similar_movies}}
