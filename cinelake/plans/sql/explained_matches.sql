WITH movies AS (
    SELECT record_no, id, title, {{text_terms:text}} AS terms
    FROM {{clean_movies}} JOIN {{feature_texts}} USING (record_no)
)
SELECT m.record_no, m.id, m.title, n.id AS similar_movie_id, n.title AS similar_movie_name,
       list_sort(list_intersect(m.terms, n.terms)) AS shared_terms
FROM {{best_matches}} b
JOIN movies m ON m.record_no = b.record_no
JOIN movies n ON n.record_no = b.similar_record_no
