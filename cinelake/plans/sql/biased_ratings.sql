-- A table of ratings with the mean and both biases of each row's model.
SELECT *,
       sum(rating - global_mean - movie_bias) OVER of_user / (10 + count(*) OVER of_user) AS user_bias
FROM (
    SELECT *, sum(rating - global_mean) OVER of_movie / (25 + count(*) OVER of_movie) AS movie_bias
    FROM (SELECT *, avg(rating) OVER (PARTITION BY model) AS global_mean FROM $input)
    WINDOW of_movie AS (PARTITION BY model, movie_id)
)
WINDOW of_user AS (PARTITION BY model, user_id)
