WITH RECURSIVE movies AS MATERIALIZED {{clean_movies}},
links AS MATERIALIZED (
    SELECT unnest([record_no, similar_record_no]) AS source,
           unnest([similar_record_no, record_no]) AS target
    FROM {{best_matches}} WHERE cosine > 0
),
reached(record_no, origin) AS (
    SELECT record_no, record_no FROM movies
    UNION
    SELECT target, origin FROM reached JOIN links ON source = record_no WHERE origin < target
)
SELECT record_no, id, family, count(*) OVER (PARTITION BY family) AS family_size
FROM (SELECT record_no, min(origin) AS family FROM reached GROUP BY record_no)
JOIN movies USING (record_no)
