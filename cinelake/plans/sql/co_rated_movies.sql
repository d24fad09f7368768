WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM {{usable_ratings}})
),
candidates AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
           count(*) / sqrt(a.size * b.size) AS cosine
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY round(cosine, 9) DESC, other_movie_id
       )::INTEGER AS place,
       other_movie_id, n_common, cosine
FROM candidates
QUALIFY place <= 10
