"""Test that training limits the vectors shuffled between blocks without changing the model."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cinelake.operators import factors, rating_blocks
from cinelake.operators.least_squares import ALSHalfStep
from cinelake.operators.packed import pack
from cinelake.operators.rating_blocks import RatingBlock, BlockMessage, RatingBlocks

SETTINGS = factors.FactorSettings(n_factors=2, n_iterations=2, n_blocks=2)
N_USERS = 4000
USER_VECTOR_BYTES = N_USERS * SETTINGS.n_factors * 4


@pytest.fixture(scope="module")
def ratings(spark):
    """Return synthetic ratings with skewed movie popularity.

    Every user rates three popular movies, and some also rate a long-tail movie.
    Some user-movie pairs appear twice.
    """
    pairs = [(user, movie) for user in range(N_USERS) for movie in range(3)]
    pairs += [(user, 3 + math.isqrt(user)) for user in range(400)]
    pairs += pairs[::7]
    rating_values = np.random.default_rng(0).integers(1, 11, len(pairs)) / 2
    rows = [(*pair, float(rating)) for pair, rating in zip(pairs, rating_values)]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


def collect_model_parameters(model):
    rows = sorted(model.as_table().collect())
    return [[row.id, row.n_ratings, row.bias, *row.features] for row in rows]


@pytest.fixture
def bytes_to_movies(monkeypatch):
    """Record the number of bytes sent to movie blocks in each iteration except the last."""
    original_relay = RatingBlocks.relay
    byte_counts = []

    def recording_relay(self, side, messages, kernel):
        if side == "movie":
            byte_counts.append(
                messages.filter("side = 'movie'")
                .selectExpr("sum(length(data))")
                .first()[0]
            )
        return original_relay(self, side, messages, kernel)

    monkeypatch.setattr(RatingBlocks, "relay", recording_relay)
    return byte_counts


def test_popular_movies_receive_partial_sums_instead_of_user_vectors(
    ratings, bytes_to_movies
):
    factors.fit_factors(ratings, SETTINGS)
    assert 0 < max(bytes_to_movies) < USER_VECTOR_BYTES / 4


@pytest.mark.parametrize("shard_size", [1500, 100_000])
def test_preaggregating_popular_movies_in_user_blocks_preserves_factors(
    ratings, monkeypatch, shard_size
):
    settings = replace(SETTINGS, shard_size=shard_size)
    preaggregated_params = collect_model_parameters(
        factors.fit_factors(ratings, settings)
    )
    monkeypatch.setattr(factors, "_GUEST_PAIRS_PER_FACTOR", math.inf)
    np.testing.assert_allclose(
        preaggregated_params,
        collect_model_parameters(factors.fit_factors(ratings, settings)),
        atol=1e-9,
    )


def test_block_solution_is_independent_of_slice_size(monkeypatch):
    rng = np.random.default_rng(1)
    zeros = np.zeros(900, np.int32)
    user_ids = rng.integers(0, 80, 900)
    rating_values = rng.random(900)
    movie_factors = rng.normal(size=(60, 2))
    movie_ids = np.arange(900) % 60
    columns = [user_ids, movie_ids, zeros, zeros, rating_values, movie_ids % 2]
    ratings_table = pa.table(columns, [*rating_blocks._RATING_COLUMNS, "cell"])
    cell_messages = rating_blocks._serialize_messages(
        message
        for cell in (0, 1)
        for message in rating_blocks._pack_cell(
            ratings_table.filter(pc.field("cell") == cell), 2, math.inf
        )
        if message.side == "user"
    )
    vectors = {
        "user profile": np.ones((80, 2)),
        "movie profile": movie_factors,
        "movie features": movie_factors,
    }
    vector_messages = rating_blocks._serialize_messages(
        BlockMessage("user", 0, key, 0, pack(x)) for key, x in vectors.items()
    )

    def solve_block():
        block = RatingBlock(
            rating_blocks._serialize_messages(rating_blocks._pack_block(cell_messages)),
            vector_messages,
        )
        slice_sizes = [
            len(block_slice.entries.columns) for block_slice in block.slices()
        ]
        return slice_sizes, ALSHalfStep(0, 2, 0.1).factors(block)

    (n_pairs,), expected = solve_block()
    monkeypatch.setattr(rating_blocks, "_SLICE_ENTRIES", 100)
    slice_sizes, actual = solve_block()
    assert (
        sum(slice_sizes) == n_pairs == len(set(zip(user_ids, movie_ids)))
        and max(slice_sizes) < 130
    )
    np.testing.assert_array_equal(actual, expected)


def test_block_count_grows_sublinearly_with_bounded_block_size():
    rating_counts = (60_000_000, 360_000_000, 4_800_000_000)
    assert [
        factors._n_training_blocks(n, factors.FactorSettings()) for n in rating_counts
    ] == [4, 8, 100]
