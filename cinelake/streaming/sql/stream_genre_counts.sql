SELECT genre, count(*) FILTER (at_start) AS start_count, count(*) FILTER (NOT at_start) AS final_count
FROM (
    SELECT unnest(genres) AS genre, true AS at_start FROM {{first_clean_records}}
    UNION ALL
    SELECT unnest(genres), false FROM {{merge_movie_updates}}
)
GROUP BY genre
