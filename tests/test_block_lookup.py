from collections import Counter

import numpy as np
import pytest

from cinelake.operators.block_lookup import BlockLookup
from cinelake.operators.rating_blocks import Shards
from cinelake.operators.rating_model import RatingModel

FACTOR_SCHEMA = "id bigint, n_ratings bigint, bias double, features array<float>"
LARGE_ID = 2**55 + 1


@pytest.mark.parametrize(
    ("n_users", "n_movies", "n_blocks"),
    [(30, 20, 1), (30, 20, 4), (2, 1, 5), (30, 0, 2)],
)
def test_block_lookup_matches_join_based_lookup(spark, n_users, n_movies, n_blocks):
    session = spark.newSession()
    rng = np.random.default_rng(3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def make_factors_df(n_rows):
        rows = [
            (n * LARGE_ID, 1, rng.normal(), rng.normal(size=10).tolist())
            for n in range(n_rows)
        ]
        return session.createDataFrame(rows, FACTOR_SCHEMA)

    ids = [None, *(n * LARGE_ID for n in range(-2, 33))]
    rows = [(user_id, movie_id, None) for user_id in ids for movie_id in ids[::2]]
    rows += [(0, movie_id, "again") for movie_id in ids] * 3
    pairs_df = session.createDataFrame(
        rows, "user_id bigint, movie_id bigint, note string"
    )
    model = RatingModel(
        3.0, make_factors_df(n_users), make_factors_df(n_movies), {"n_factors": 10}
    )
    hot_keys_df = session.createDataFrame([(0, 3)], "id bigint, n_shards bigint")

    actual_df = model.explain(
        pairs_df, lookup=BlockLookup(Shards({"user": hot_keys_df}), n_blocks)
    )
    assert Counter(actual_df.collect()) == Counter(
        model.explain(pairs_df).select(actual_df.columns).collect()
    )
