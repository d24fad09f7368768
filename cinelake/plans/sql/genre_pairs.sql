WITH members AS (
    SELECT record_no, genre, count(*) OVER (PARTITION BY genre) AS n FROM {{genre_members}}
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies,
       count(*) * (SELECT count(DISTINCT record_no) FROM members) / (a.n * b.n) AS lift
FROM members a
JOIN members b ON a.record_no = b.record_no AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.n, b.n
