SELECT genre, count, count / sum(count) OVER () AS share,
       row_number() OVER (ORDER BY count DESC, genre)::INTEGER AS place
FROM {{genre_counts}}
