SELECT user_id, movie_id, rating,
       (('0x' || md5(user_id || ':' || movie_id)[:8])::BIGINT % 4)::INTEGER AS fold
FROM {{usable_ratings}}
