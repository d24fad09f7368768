SELECT belongs_to_collection, count(*) AS counts
FROM {{clean_movies}}
WHERE belongs_to_collection IS NOT NULL
GROUP BY ALL
