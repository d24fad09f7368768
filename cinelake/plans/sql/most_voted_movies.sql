SELECT record_no, id, title, vote_count FROM {{scored_movies}} WHERE vote_count >= min_votes
