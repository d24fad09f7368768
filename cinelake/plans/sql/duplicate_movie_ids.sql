SELECT id,
       count(*) AS n_records,
       count(DISTINCT (
           title, belongs_to_collection, genres, release_date, tagline, vote_average, vote_count
       )) AS n_versions,
       min(record_no) AS first_record_no,
       max(record_no) AS last_record_no,
       min(vote_count) AS min_vote_count,
       max(vote_count) AS max_vote_count
FROM {{clean_movies}}
GROUP BY id
HAVING count(*) > 1
