"""Estimate user and movie rating biases relative to the global mean."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from cinelake.functions.sql import double
from cinelake.operators.hot_keys import HotKeys
from cinelake.operators.rating_blocks import RatingBlocks
from cinelake.operators.rating_model import RatingModel
from cinelake.sources.storage import materialize, release

log = logging.getLogger(__name__)

# Shuffling one scalar per movie is cheap, so the joint fit uses many small blocks.
_MIN_BLOCKS, _BLOCK_RATINGS = 12, 8_000_000


@dataclass(frozen=True)
class Damping:
    """Regularization strengths, as the number of zero-bias pseudo-ratings added to each estimate.

    The defaults are from Koren and Bell, "Advances in collaborative filtering", 2011.
    """

    user: float = 10
    movie: float = 25


def fit_biases(
    ratings: DataFrame, damping: Damping = Damping(), hot_movies: HotKeys | None = None
) -> RatingModel:
    """Fit the baseline model: movie biases first, then user biases on the residuals.

    Without ``hot_movies``, join skew is left to adaptive query execution.
    """
    mean = ratings.agg(avg("rating")).first()[0]
    movies = _damped_means(
        ratings, "movie_id", f"rating - {double(mean)}", damping.movie
    )
    biases = movies.selectExpr("id AS movie_id", "bias")
    joined = (
        hot_movies.join(ratings, biases)
        if hot_movies
        else ratings.join(biases, "movie_id")
    )
    users = _damped_means(
        joined, "user_id", f"rating - {double(mean)} - bias", damping.user
    )
    return RatingModel(mean, users, movies)


def fit_block_biases(
    blocks: RatingBlocks, mean: float | None, damping: Damping = Damping()
) -> RatingModel:
    """Fit the :func:`fit_biases` model on block-partitioned ratings, without joining them."""
    movies = _block_means(blocks, "movie", mean, damping.movie)
    return RatingModel(
        mean, _block_means(blocks, "user", mean, damping.user, movies), movies
    )


def fit_joint_biases(
    ratings: DataFrame, damping: Damping = Damping(), tolerance: float = 1e-4
) -> RatingModel:
    """Jointly fit the biases that minimize regularized squared error, each to within ``tolerance``.

    Given the movie biases, the optimal user biases are damped means. Substituting them leaves a
    linear system over the movies, which preconditioned conjugate gradient solves in a few
    iterations. Alternating between users and movies would converge slowly when a single user-movie
    pair has many rows.
    """
    solver = _MovieBiasSolver(ratings, damping)
    prev_sq_norm = math.inf
    while True:
        residual_sq_norm, error_bound = solver.state.selectExpr(
            "sum(residual * residual / diagonal)",
            "coalesce(max(abs(residual) / margin), 0)",
        ).first()
        log.info("joint biases: error at most %.2g", error_bound)
        if error_bound <= tolerance:
            return solver.finish()
        solver.take_step(residual_sq_norm, momentum=residual_sq_norm / prev_sq_norm)
        prev_sq_norm = residual_sq_norm


def _damped_means(
    df: DataFrame, key: str, value_expr: str, damping: float, weight: str = "1L"
) -> DataFrame:
    return materialize(
        df.groupBy(expr(f"{key} AS id")).agg(
            expr(f"sum({weight}) AS n_ratings"),
            expr(
                f"sum({weight} * ({value_expr})) / ({double(damping)} + sum({weight})) AS bias"
            ),
        )
    )


def _block_means(
    blocks: RatingBlocks,
    side: str,
    mean: float | None,
    damping: float,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Compute one side's damped mean residuals, net of ``mean`` and any biases in ``movies``."""
    if movies is None:
        sums, sum_expr = blocks.sums(side), "total"
    else:
        msgs = blocks.deliver(
            "movie", movies.selectExpr("id", "array(bias) AS vector"), "bias", 1
        )
        sums = blocks.sums(side, msgs, "bias")
        sum_expr = "(total - vector[0])"
    return _damped_means(
        sums, "id", f"{sum_expr} / n - {double(mean)}", damping, weight="n"
    )


class _MovieBiasSolver:
    """Preconditioned conjugate gradient solver for the movie biases.

    ``state`` has one row per movie, with its current ``bias`` and its equation's ``residual``. The
    system is diagonally dominant by ``margin``, so the maximum ``abs(residual) / margin`` bounds
    the error of every bias. The ratings stay in their blocks across iterations.
    """

    def __init__(self, ratings: DataFrame, damping: Damping):
        self._damping = damping
        self._mean = ratings.agg(avg("rating")).first()[0]
        self._blocks = RatingBlocks.even(ratings, _MIN_BLOCKS, _BLOCK_RATINGS)
        self._blocks.pin("user")
        user_reg = double(damping.user)
        movie_reg = double(damping.movie)
        users = _block_means(self._blocks, "user", self._mean, damping.user)
        vectors = users.selectExpr(
            "id", f"array(bias, {user_reg} / ({user_reg} + n_ratings)) AS vector"
        )
        self.state = self._stored = materialize(
            self._blocks.sums(
                "movie", self._blocks.deliver("user", vectors, "parts", 2), "parts"
            )
            .groupBy(expr("id AS movie_id"))
            .agg(
                expr("sum(n) AS n_ratings"),
                expr(f"sum(total - n * {double(self._mean)} - vector[0]) AS residual"),
                expr(f"{movie_reg} + sum(n) AS diagonal"),
                expr(f"{movie_reg} + sum(vector[1]) AS margin"),
            )
            .selectExpr("*", "0D AS bias", "0D AS step")
        )
        release(users)

    def take_step(self, residual_sq_norm: float, momentum: float) -> None:
        """Update the biases along the next conjugate direction, using the optimal step size.

        ``residual_sq_norm`` is the preconditioned squared norm of the current residual.
        """
        direction = expr(f"residual / diagonal + {double(momentum)} * step")
        state = self.state.withColumn("step", direction)
        damping = self._damping
        gram_product = self._blocks.gram_product(
            state.selectExpr("movie_id AS id", "array(step) AS vector"),
            width=1,
            cells=lambda entries: entries.counts,
            scale=lambda n_ratings: 1 / (damping.user + n_ratings),
        ).toDF("movie_id", "absorbed")
        matvec = expr("diagonal * step - absorbed[0]")
        state = state.join(gram_product, "movie_id").withColumn("effect", matvec)
        state = materialize(state.drop("absorbed"))
        release(self._stored)
        step_size = double(
            residual_sq_norm / state.selectExpr("sum(step * effect)").first()[0]
        )
        self._stored = state
        self.state = state.withColumns(
            {
                "bias": expr(f"bias + {step_size} * step"),
                "residual": expr(f"residual - {step_size} * effect"),
            }
        )

    def finish(self) -> RatingModel:
        """Build the model from the current movie biases and release the rating blocks."""
        movies = self.state.selectExpr("movie_id AS id", "n_ratings", "bias")
        users = _block_means(
            self._blocks, "user", self._mean, self._damping.user, movies
        )
        self._blocks.release()
        self._blocks.shards.release()
        return RatingModel(self._mean, users, movies)
