WITH movies AS {{clean_movies}},
weights AS {{tfidf_weights}},
titles AS (
    SELECT id, title, concat(array_to_string(genres, ' '), ' ', replace(tagline, '''', '_')) AS text
    FROM {{merge_movie_updates}} ANTI JOIN movies USING (id)
),
known AS (
    SELECT id, term, count(*) * (ln((1 + (SELECT count(*) FROM movies)) / (1 + doc_freq)) + 1) AS raw
    FROM (SELECT id, unnest({{text_terms:text}}) AS term FROM titles)
    JOIN (SELECT DISTINCT term, doc_freq FROM weights) USING (term)
    GROUP BY id, term, doc_freq
),
lengths AS (SELECT id, count(*) AS n_terms, sqrt(sum(raw * raw)) AS norm FROM known GROUP BY id),
matches AS (
    SELECT k.id, n_terms, w.record_no, sum(raw / norm * weight) AS cosine
    FROM known k JOIN lengths USING (id) JOIN weights w USING (term)
    GROUP BY k.id, n_terms, w.record_no
    QUALIFY row_number() OVER (PARTITION BY k.id ORDER BY round(cosine, 9) DESC, w.record_no) = 1
)
SELECT t.id, t.title, coalesce(n_terms, 0)::INTEGER AS n_known_terms,
       m.id AS similar_movie_id, m.title AS similar_movie_name, cosine
FROM titles t LEFT JOIN matches USING (id) LEFT JOIN movies m USING (record_no)
