SELECT 'size' AS section, 'movies' AS label, count(*) AS n, NULL::DOUBLE AS share, 1 AS place
FROM {{clean_movies}}
UNION ALL
SELECT 'size', 'ratings', count(*), NULL, 2 FROM ratings
UNION ALL
SELECT 'genre', * FROM {{genre_share}}
UNION ALL
SELECT 'word', word, count, NULL, row_number() OVER (ORDER BY count DESC, word)::INTEGER
FROM {{commonest_words}}
UNION ALL
SELECT 'collection', belongs_to_collection, counts, NULL,
       row_number() OVER (ORDER BY counts DESC, belongs_to_collection)::INTEGER AS place
FROM {{collection_counts}}
QUALIFY place <= 30
UNION ALL
SELECT 'year', release_year::VARCHAR, movie_counts, NULL,
       row_number() OVER (ORDER BY release_year)::INTEGER
FROM {{movies_per_year}}
