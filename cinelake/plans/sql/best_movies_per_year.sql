SELECT release_year,
       row_number() OVER (PARTITION BY release_year ORDER BY place)::INTEGER AS year_place,
       id, title, score, place AS overall_place
FROM {{movie_ranking}}
JOIN {{release_years}} USING (record_no)
QUALIFY year_place <= 10
