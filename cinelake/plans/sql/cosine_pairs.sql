WITH descriptions AS (
    SELECT min(record_no) AS record_no, count(*) AS n_movies
    FROM (
        SELECT record_no, list((term, term_count) ORDER BY term) AS bag
        FROM {{term_counts}} GROUP BY record_no
    )
    GROUP BY bag
)
SELECT a.record_no, b.record_no AS other_record_no, id, similar_movie_id AS other_id,
       a.n_movies, b.n_movies AS other_n_movies, cosine
FROM {{shared_term_cosines}} c
JOIN descriptions a ON a.record_no = c.record_no
JOIN descriptions b ON b.record_no = c.similar_record_no
WHERE a.record_no < b.record_no AND round(cosine, 9) >= 0.8
