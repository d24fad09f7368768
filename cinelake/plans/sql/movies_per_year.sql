SELECT release_year, count(*) AS movie_counts FROM {{release_years}} GROUP BY ALL
