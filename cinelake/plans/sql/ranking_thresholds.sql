WITH movies AS {{clean_movies}},
priors AS (
    SELECT unnest([50, 75, 90, 95, 99]) AS quantile_pct,
           count(*) AS n_movies,
           avg(vote_average) AS mean_vote,
           round(unnest(quantile_cont(vote_count, [0.5, 0.75, 0.9, 0.95, 0.99])), 6) AS min_votes
    FROM movies
)
SELECT priors.*, count(*) AS n_ranked,
       max((vote_count * vote_average + min_votes * mean_vote) / nullif(vote_count + min_votes, 0))
           AS top_score
FROM priors
JOIN movies ON vote_count >= min_votes
GROUP BY ALL
