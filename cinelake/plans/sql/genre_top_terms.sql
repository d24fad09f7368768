WITH members AS (
    SELECT genre, record_no, count(*) OVER (PARTITION BY genre) AS size FROM {{genre_members}}
),
means AS (
    SELECT genre, term, count(*) AS n_movies, sum(weight) / size AS mean_weight
    FROM members JOIN {{tfidf_weights}} USING (record_no)
    WHERE term NOT IN (SELECT unnest({{text_terms:genre}}) FROM members)
    GROUP BY genre, term, size
)
SELECT genre,
       row_number() OVER (
           PARTITION BY genre ORDER BY round(mean_weight, 9) DESC, term
       )::INTEGER AS place,
       term, n_movies, mean_weight
FROM means
QUALIFY place <= 20
