"""Biased matrix factorization (Koren, Bell and Volinsky, 2009) using alternating least squares."""

import math
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cinelake.operators.biases import Damping, fit_block_biases
from cinelake.operators.block_lookup import BlockLookup
from cinelake.operators.least_squares import FoldIn, ALSHalfStep, solve_side
from cinelake.operators.ordering import number_rows
from cinelake.operators.rating_blocks import OPPOSITE_SIDE, RatingBlocks, Shards
from cinelake.operators.rating_model import RatingModel
from cinelake.session import run_in_parallel
from cinelake.sources.storage import materialize, release

# Factors learned from n ratings are shrunk by n / (n + damping). ALS scales its penalty by n,
# which would otherwise let movies with one or two ratings top everyone's recommendations.
_FACTOR_DAMPING = 2
# Approximate maximum number of ratings per task, reduced proportionally above ten factors.
_BLOCK_RATINGS = 16_000_000
# Each additional block replicates more vectors. With up to ten factors, the vectors are small
# enough to allow larger blocks, as long as each (user block, movie block) pair has at most
# _CELL_RATINGS ratings.
_NARROW_BLOCK_RATINGS = 48_000_000
_CELL_RATINGS = 6_000_000
# Once a movie has this many pairs per factor in a user block, its pre-aggregated normal equations
# are smaller than the vectors of the users that no other movie in its block needs.
_GUEST_PAIRS_PER_FACTOR = 8
# Once all cores are in use, more concurrent training runs are allowed only up to this total number
# of ratings per core.
_CORE_RATINGS = 8_000_000
# Checkpoint the factors after this many iterations, or once the iterations have processed this many
# ratings per core. This keeps the query plans short and frees the shuffle files written so far.
_PLAN_ROUNDS, _PLAN_RATINGS = 8, 64_000_000


@dataclass(frozen=True)
class FactorSettings:
    """Training hyperparameters. The same settings produce the same model on any cluster.

    ``n_blocks`` is the minimum number of ALS tasks; more are used if the data volume requires it.
    A user or movie with more than ``shard_size`` ratings is split into shards.
    """

    n_factors: int = 10
    regularization: float = 0.1
    n_iterations: int = 8
    seed: int = 0
    shard_size: int = 1_000_000
    n_blocks: int = 4


@dataclass(frozen=True)
class Slots:
    """The sharding of skewed ids, and a compact ``slot`` index per user ``id`` and ``shard``."""

    shards: Shards
    users: DataFrame

    @staticmethod
    def of(ratings: DataFrame, shard_size: int) -> "Slots":
        """Build slots that can be shared by training sets drawn from these ratings."""
        users = materialize(ratings.selectExpr("user_id AS id").distinct())
        return Slots.number(users, Shards.of(ratings, shard_size))

    @staticmethod
    def number(users: DataFrame, shards: Shards) -> "Slots":
        """Assign slots to a DataFrame of distinct users."""
        user_shards = shards.copies(users.select("id"), "user")
        return Slots(shards, number_rows(user_shards, ["id", "shard"], "slot"))


class TrainingSet:
    """Ratings prepared once for reuse with any settings of up to ``settings.n_factors`` factors.

    ALS has no bias terms, so it is fitted to the residuals of the bias model. Every iteration but
    the last fits each shard independently. The last one computes the exact least-squares factors
    of every id, sharded or not. Exiting the ``with`` block releases the prepared ratings; fitted
    models remain valid. ``lookup`` is sized for predicting held-out ratings with those models.
    """

    def __init__(
        self,
        ratings: DataFrame,
        settings: FactorSettings = FactorSettings(),
        slots: Slots | None = None,
    ):
        self.spark = ratings.sparkSession
        (self.n_ratings, global_mean), shards = run_in_parallel(
            self.spark,
            ratings.selectExpr("count(*)", "avg(rating)").first,
            lambda: slots.shards if slots else Shards.of(ratings, settings.shard_size),
        )
        n_blocks = _n_training_blocks(self.n_ratings, settings)
        min_guest_pairs = _GUEST_PAIRS_PER_FACTOR * settings.n_factors
        self._blocks = RatingBlocks(ratings, shards, n_blocks, min_guest_pairs)
        self.lookup = BlockLookup(shards, n_blocks)
        self.baseline = fit_block_biases(self._blocks, global_mean)
        users = self.baseline.users

        def build_user_slots() -> DataFrame:
            if slots:
                return materialize(slots.users.join(users, "id", "left_semi"))
            return Slots.number(users, shards).users

        def distribute_profiles(side: str, biases: DataFrame) -> DataFrame:
            vectors = biases.selectExpr("id", "array(n_ratings, bias) AS vector")
            return materialize(
                self._blocks.deliver(side, vectors, "profile", 2, n_private=1)
            )

        self._slots, *self._profiles = run_in_parallel(
            self.spark,
            build_user_slots,
            partial(distribute_profiles, "user", users),
            partial(distribute_profiles, "movie", self.baseline.movies),
        )
        pin_jobs = (
            partial(self._blocks.pin, side, *self._profiles) for side in OPPOSITE_SIDE
        )
        run_in_parallel(self.spark, *pin_jobs)

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.release()
        release(*self._profiles)

    def fit(self, settings: FactorSettings) -> RatingModel:
        """Return the baseline model extended with factors trained using ``settings``."""
        blocks = self._blocks
        global_mean = self.baseline.global_mean
        if global_mean is None:
            empty_df = self.baseline.users.selectExpr("*", "array(0F) AS features")
            return RatingModel(None, empty_df, empty_df, asdict(settings))
        if settings.n_iterations < 1 or settings.regularization < 0:
            raise ValueError(
                "n_iterations must be positive and regularization not negative"
            )
        make_step = partial(
            ALSHalfStep, global_mean, settings.n_factors, settings.regularization
        )

        def make_float32_step(iteration: int) -> ALSHalfStep:
            next_is_last = iteration == settings.n_iterations - 1
            return make_step(np.float32, np.float64 if next_is_last else np.float32)

        initial_factors = self._random_start(settings)
        messages = blocks.start(
            "user",
            initial_factors,
            "features",
            settings.n_factors,
            make_float32_step(0).send,
        )
        ratings_budget = self.spark.sparkContext.defaultParallelism * _PLAN_RATINGS
        checkpoint_interval = min(
            _PLAN_ROUNDS, max(1, int(ratings_budget / _load(self.n_ratings, settings)))
        )
        last_checkpoint = messages
        for iteration in range(1, settings.n_iterations):
            if iteration % checkpoint_interval:
                messages = blocks.relay(
                    "movie", messages, make_float32_step(iteration).pass_on
                )
            else:
                checkpoint = materialize(
                    blocks.relay("movie", messages, make_float32_step(iteration).keep)
                )
                release(last_checkpoint)
                messages = blocks.relay(
                    "movie", checkpoint, make_float32_step(iteration).send
                )
                last_checkpoint = checkpoint
            messages = blocks.relay(
                "user", messages, make_float32_step(iteration).pass_on
            )
        movies = solve_side(blocks, "movie", messages, make_step())
        release(last_checkpoint)
        movie_vectors = movies.selectExpr("id", "features AS vector")
        messages = blocks.deliver(
            "movie", movie_vectors, "features", settings.n_factors
        )
        users = solve_side(blocks, "user", messages, make_step())
        return RatingModel(
            global_mean, _damp_factors(users), _damp_factors(movies), asdict(settings)
        )

    def _random_start(self, settings: FactorSettings) -> DataFrame:
        """Return the initial user factors of MLlib's ALS, so that seeds are compatible with it."""
        untrained_model = ALS(
            rank=settings.n_factors,
            maxIter=0,
            seed=settings.seed,
            numUserBlocks=settings.n_blocks,
            numItemBlocks=settings.n_blocks,
            intermediateStorageLevel="DISK_ONLY",
            finalStorageLevel="DISK_ONLY",
        ).fit(
            self._slots.selectExpr("slot AS user", "slot % 64 AS item", "0F AS rating")
        )
        return self._slots.join(
            untrained_model.userFactors.toDF("slot", "vector"), "slot"
        )


def fit_factors(
    ratings: DataFrame, settings: FactorSettings = FactorSettings()
) -> RatingModel:
    """Fit the global mean, biases and factors to valid ratings."""
    with TrainingSet(ratings, settings) as training_set:
        return training_set.fit(settings)


def fold_in(model: RatingModel, ratings: DataFrame, side: str) -> DataFrame:
    """Return updated ``user`` or ``movie`` model rows for ratings that the model has not seen.

    The other side stays fixed. Each id's bias and factors are updated by a ridge regression on the
    model's residuals. New ids are the least constrained; the more ratings an id already has, the
    smaller its update. The ratings must be valid. Those of a skewed id never need to be collected
    in a single task.
    """
    settings = FactorSettings(model.settings["n_factors"])
    n_ratings, shards = run_in_parallel(
        ratings.sparkSession,
        ratings.count,
        lambda: Shards.of(ratings, settings.shard_size),
    )
    # Profiles store the factors in double precision, so fewer ratings fit in a block.
    blocks = RatingBlocks(ratings, shards, _n_blocks(3 * n_ratings, settings))
    profile_sql = "concat(array(n_ratings, bias), features) AS vector"
    user_messages, movie_messages = (
        blocks.deliver(
            side_name,
            side_df.selectExpr("id", profile_sql),
            "profile",
            2 + settings.n_factors,
        )
        for side_name, side_df in zip(OPPOSITE_SIDE, (model.users, model.movies))
    )
    regression = FoldIn(
        model.global_mean or 0, settings.n_factors, getattr(Damping(), side)
    )
    updated_df = solve_side(
        blocks, side, user_messages.union(movie_messages), regression
    )
    blocks.release()
    shards.release()
    return updated_df


def max_concurrent_trainings(
    spark: SparkSession, n_ratings: int, settings: FactorSettings
) -> int:
    """Return how many models to train concurrently. More would use extra disk for little gain."""
    n_cores = spark.sparkContext.defaultParallelism
    n_within_budget = int(n_cores * _CORE_RATINGS / max(1, _load(n_ratings, settings)))
    return max(
        n_within_budget, math.ceil(n_cores / _n_training_blocks(n_ratings, settings))
    )


def _load(n_ratings: int, settings: FactorSettings) -> float:
    return n_ratings * max(1, settings.n_factors / 10)


def _n_blocks(n_ratings: int, settings: FactorSettings) -> int:
    return max(
        settings.n_blocks, math.ceil(_load(n_ratings, settings) / _BLOCK_RATINGS)
    )


def _n_training_blocks(n_ratings: int, settings: FactorSettings) -> int:
    if settings.n_factors > 10:
        return _n_blocks(n_ratings, settings)
    required_blocks = max(
        n_ratings / _NARROW_BLOCK_RATINGS, math.sqrt(n_ratings / _CELL_RATINGS)
    )
    return min(
        max(settings.n_blocks, math.ceil(required_blocks)),
        _n_blocks(n_ratings, settings),
    )


def _damp_factors(factors_df: DataFrame) -> DataFrame:
    shrinkage_sql = f"n_ratings / (n_ratings + {_FACTOR_DAMPING})"
    return factors_df.withColumn(
        "features", expr(f"transform(features, x -> float(x * {shrinkage_sql}))")
    )
