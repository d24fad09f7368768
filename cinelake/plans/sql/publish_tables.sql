SELECT table_name, header,
       count(id) AS n_rows,
       count(DISTINCT id) AS n_ids,
       count(id) FILTER (coalesce(title, '') = '') AS n_null_titles,
       coalesce(sum(length(title)), 0)::BIGINT AS title_chars
FROM (
    VALUES ('movies_ranking', 'id,title,score'),
           ('movies_processing2', 'id,title,similar_movie_id,similar_movie_name')
) AS headers(table_name, header)
LEFT JOIN {{published_rows}} USING (table_name)
GROUP BY ALL
