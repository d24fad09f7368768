WITH shares AS (
    SELECT release_year, genre, count(*) AS count,
           count(*) / sum(count(*)) OVER (PARTITION BY release_year) AS share
    FROM (
        SELECT year(release_date)::INTEGER AS release_year, unnest(genres) AS genre
        FROM {{clean_movies}}
    )
    GROUP BY release_year, genre
)
SELECT s.*,
       CASE WHEN s.release_year - 1 IN (SELECT release_year FROM shares)
            THEN coalesce(p.share, 0) END AS previous_share
FROM shares s
LEFT JOIN shares p ON p.genre = s.genre AND p.release_year = s.release_year - 1
