SELECT movie_id, l.id AS catalog_id, n_ratings,
       CASE
           WHEN l.movie_id IS NULL THEN 'no_link'
           WHEN l.id IS NULL THEN 'bad_link'
           WHEN l.id IN (SELECT id FROM {{clean_movies}}) THEN 'linked'
           WHEN l.id IN (SELECT id FROM {{parsed_numbers}}) THEN 'rejected'
           ELSE 'not_in_export'
       END AS status
FROM (SELECT movie_id, count(*) AS n_ratings FROM ratings WHERE movie_id IS NOT NULL GROUP BY ALL)
LEFT JOIN {{catalog_links}} l USING (movie_id)
