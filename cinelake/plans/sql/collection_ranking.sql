SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC NULLS LAST, belongs_to_collection) AS place
FROM (
    SELECT belongs_to_collection,
           count(*) AS n_movies,
           sum(vote_count)::BIGINT AS total_votes,
           min(release_date) AS first_release,
           max(release_date) AS last_release,
           (sum(vote_count * vote_average) + min_votes * mean_vote)
               / nullif(sum(vote_count) + min_votes, 0) AS score
    FROM {{scored_movies}}
    WHERE belongs_to_collection IS NOT NULL
    GROUP BY belongs_to_collection, mean_vote, min_votes
)
