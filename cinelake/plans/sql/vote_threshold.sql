SELECT max(min_votes) AS min_votes, count(*) FILTER (vote_count >= min_votes) AS n_ranked
FROM {{scored_movies}}
