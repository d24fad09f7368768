WITH chart AS (SELECT * FROM {{movie_ranking}} QUALIFY place = min(place) OVER (PARTITION BY id)),
seen AS (
    SELECT user_id, list(id) AS ids
    FROM {{usable_ratings}} LEFT JOIN {{catalog_links}} USING (movie_id)
    GROUP BY user_id
)
SELECT user_id, row_number() OVER in_order::INTEGER AS place, id, title, score
FROM seen JOIN chart ON NOT list_contains(ids, id)
WINDOW in_order AS (PARTITION BY user_id ORDER BY chart.place)
QUALIFY row_number() OVER in_order <= 10
