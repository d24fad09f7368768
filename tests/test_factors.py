from dataclasses import replace

import numpy as np
import pytest

from cinelake.operators import factors
from cinelake.operators.biases import fit_biases
from cinelake.operators.factors import FactorSettings
from cinelake.operators.rating_model import RatingModel

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double"
FACTOR_SCHEMA = "id bigint, n_ratings bigint, bias double, features array<float>"
LARGE_ID = 2**40
SETTINGS = FactorSettings(n_factors=3, regularization=0.05)


def side(spark, biases, features):
    rows = [
        (key, 1, float(b), x.tolist())
        for key, (b, x) in enumerate(zip(biases, features))
    ]
    return spark.createDataFrame(rows, FACTOR_SCHEMA)


def test_unknown_ids_fall_back_to_global_mean_and_known_biases(spark):
    users_df = side(spark, [0.5], np.array([[2.0, 1]]))
    movies_df = side(spark, [-3], np.array([[3.0, 1]]))
    expected = {(0, 0): 5, (0, 7): 3.5, (7, 0): 1, (None, None): 3}
    pairs_df = spark.createDataFrame(list(expected), "user_id long, movie_id long")
    estimates = RatingModel(3.0, users_df, movies_df).estimate(pairs_df).collect()
    assert {
        (user_id, movie_id): estimate for user_id, movie_id, estimate in estimates
    } == expected


def test_fold_in_counts_repeated_ratings_without_shuffling_normal_equations(
    spark, shuffles
):
    users_df = side(spark, [0], np.zeros((1, 1)))
    movies_df = side(spark, [0.5], np.array([[2.0]]))
    ratings_df = spark.createDataFrame([(7, 0, 5.0), (7, 0, 4.0)], RATING_SCHEMA)
    model = RatingModel(3.0, users_df, movies_df, {"n_factors": 1})
    (row,) = factors.fold_in(model, ratings_df, "user").collect()
    assert row[:2] == (7, 2)
    assert [row.bias, *row.features] == pytest.approx(
        np.linalg.solve([[12, 4], [4, 10]], [2, 4])
    )
    assert not any("position" in columns for columns in shuffles())


def test_high_rank_model_gives_same_estimates_without_higher_order_functions(spark):
    rng = np.random.default_rng(14)
    users_df, movies_df = (
        side(spark, np.zeros(3), rng.normal(0, 0.2, (3, 100))) for _ in range(2)
    )
    pairs_df = spark.range(16).selectExpr("id DIV 4 AS user_id", "id % 4 AS movie_id")
    estimates_df = RatingModel(3.0, users_df, movies_df, {"n_factors": 100}).estimate(
        pairs_df
    )
    assert "lambda" not in estimates_df._jdf.queryExecution().optimizedPlan().toString()
    expected_df = RatingModel(3.0, users_df, movies_df).estimate(pairs_df)
    assert sorted(estimates_df.collect()) == sorted(expected_df.collect())
