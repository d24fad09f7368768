WITH movies AS {{clean_movies}}
SELECT record_no, id, term, term_count, doc_freq,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY record_no)) AS weight
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY term) AS doc_freq,
           term_count * (ln((1 + (SELECT count(*) FROM movies)) / (1 + doc_freq)) + 1) AS raw
    FROM {{term_counts}}
)
JOIN movies USING (record_no)
