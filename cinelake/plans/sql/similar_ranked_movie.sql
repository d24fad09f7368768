SELECT record_no, id, similar_movie_id, similar_movie_name, similar_score, cosine
FROM {{clean_movies}}
LEFT JOIN (
    SELECT c.record_no, similar_movie_id, title AS similar_movie_name, score AS similar_score, cosine
    FROM {{shared_term_cosines}} c
    JOIN {{movie_ranking}} r ON r.record_no = c.similar_record_no AND r.id != c.id
    QUALIFY row_number() OVER (PARTITION BY c.record_no ORDER BY round(cosine, 9) DESC, place) = 1
) USING (record_no)
