SELECT record_no, id, title, score,
       row_number() OVER (ORDER BY score DESC NULLS LAST, id, record_no) AS place
FROM {{scored_movies}}
WHERE vote_count >= min_votes
