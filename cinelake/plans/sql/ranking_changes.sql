WITH old_catalog AS {{first_clean_records}},
new_catalog AS {{merge_movie_updates}},
o AS (
    SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS place
    FROM {{weighted_scores:old_catalog}} WHERE vote_count >= min_votes
),
n AS (
    SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS place
    FROM {{weighted_scores:new_catalog}} WHERE vote_count >= min_votes
)
SELECT id, if(n.id IS NULL, o.title, n.title) AS title,
       o.place AS old_place, n.place AS new_place, o.score AS old_score, n.score AS new_score,
       CASE
           WHEN o.id IS NULL THEN 'entered'
           WHEN n.id IS NULL THEN 'left'
           ELSE ['up', 'same', 'down'][2 + sign(n.place - o.place)]
       END AS movement
FROM o FULL JOIN n USING (id)
