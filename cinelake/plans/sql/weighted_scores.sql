-- A table of movies with its own prior and every movie's score.
SELECT *,
       vote_count / nullif(vote_count + min_votes, 0) * vote_average
           + min_votes / nullif(vote_count + min_votes, 0) * mean_vote AS score
FROM (
    SELECT *,
           avg(vote_average) OVER () AS mean_vote,
           round(quantile_cont(vote_count, 0.9) OVER (), 6) AS min_votes
    FROM $input
)
