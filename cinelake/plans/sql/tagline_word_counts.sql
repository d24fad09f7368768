SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(tagline, ' ')) AS word FROM {{clean_movies}})
GROUP BY word
