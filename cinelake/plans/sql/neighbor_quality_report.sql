WITH movies AS {{clean_movies}}
SELECT coalesce(m.genres[1], '') AS main_genre,
       count(*) AS n_movies,
       count(*) FILTER (round(cosine, 9) = 0) AS n_fallback,
       count(*) FILTER (round(cosine, 9) = 1) AS n_identical,
       count(*) FILTER (m.id = n.id) AS n_same_id,
       count(m.belongs_to_collection) AS n_in_collection,
       count(*) FILTER (m.belongs_to_collection = n.belongs_to_collection) AS n_same_collection,
       count(DISTINCT n.record_no) AS n_neighbors,
       avg(round(cosine, 9)) AS mean_cosine
FROM {{best_matches}} b
JOIN movies m ON m.record_no = b.record_no
JOIN movies n ON n.record_no = b.similar_record_no
GROUP BY ALL
