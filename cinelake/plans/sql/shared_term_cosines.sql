-- The cosine of every two movies that share a term, a movie with itself included.
WITH weights AS {{tfidf_weights}}
SELECT a.record_no, a.id, b.record_no AS similar_record_no, b.id AS similar_movie_id,
       sum(a.weight * b.weight) AS cosine
FROM weights a JOIN weights b USING (term)
GROUP BY ALL
