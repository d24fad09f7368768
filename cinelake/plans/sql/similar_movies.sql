WITH movies AS {{clean_movies}}
SELECT m.record_no, m.id, m.title, n.id AS similar_movie_id, n.title AS similar_movie_name
FROM {{best_matches}} b
JOIN movies m ON m.record_no = b.record_no
JOIN movies n ON n.record_no = b.similar_record_no
