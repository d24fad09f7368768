SELECT genre, record_no, id, title,
       (vote_count * vote_average + min_votes * mean_vote) / nullif(vote_count + min_votes, 0) AS score,
       row_number() OVER (
           PARTITION BY genre ORDER BY round(score, 9) DESC NULLS LAST, id, record_no
       ) AS place
FROM (
    SELECT *,
           avg(vote_average) OVER (PARTITION BY genre) AS mean_vote,
           round(quantile_cont(vote_count, 0.9) OVER (PARTITION BY genre), 6) AS min_votes
    FROM {{genre_members}}
)
WHERE vote_count >= min_votes
