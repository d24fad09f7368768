SELECT c.record_no,
       row_number() OVER (
           PARTITION BY c.record_no ORDER BY round(cosine, 9) DESC, similar_record_no
       )::INTEGER AS place,
       c.id, similar_record_no, similar_movie_id, m.title AS similar_movie_name, cosine
FROM {{shared_term_cosines}} c
JOIN {{clean_movies}} m ON m.record_no = c.similar_record_no
WHERE c.id != similar_movie_id
QUALIFY place <= 10
