SELECT record_no, vote_average, vote_count, mean_vote, min_votes FROM {{scored_movies}}
