"""The rating model: a global mean, user and movie biases and, optionally, latent factors."""

import json
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, zeroifnull

from cinelake.functions.scores import clip
from cinelake.functions.sql import double, quote
from cinelake.functions.vectors import dot
from cinelake.operators.block_lookup import BlockLookup
from cinelake.session import run_in_parallel
from cinelake.sources.publishing import resolve_published_path, publish
from cinelake.sources.storage import UniqueDirectory, exists, rename, store

# Predictions are clipped to whole-star bounds, although ratings can be as low as half a star.
PREDICTION_RANGE = (1, 5)

FACTOR_COLUMNS = ("kind", "id", "n_ratings", "global_mean", "bias", "features")


@dataclass(frozen=True)
class RatingModel:
    """A fitted model with materialized ``users`` and ``movies`` tables of ``(id, n_ratings, bias)``.

    A factor model's tables also have a ``features`` column. ``global_mean`` is ``None`` if the
    training set was empty.
    """

    global_mean: float | None
    users: DataFrame
    movies: DataFrame
    settings: dict[str, Any] = field(default_factory=dict)

    @property
    def has_factors(self) -> bool:
        """Whether the model has latent factors in addition to its biases."""
        return "features" in self.users.columns

    def side(self, name: str) -> DataFrame:
        """Return the ``user`` or ``movie`` table with its columns prefixed by ``name``."""
        df = {"user": self.users, "movie": self.movies}[name]
        return df.toDF(*(f"{name}_{column}" for column in df.columns))

    def for_pair(self, user_id: int, movie_id: int) -> "RatingModel":
        """Filter the model to one user and movie, so scoring them avoids a full-table shuffle."""
        return replace(
            self,
            users=self.users.filter(col("id") == user_id),
            movies=self.movies.filter(col("id") == movie_id),
        )

    def explain(
        self,
        pairs: DataFrame,
        prediction_range: tuple[float, float] = PREDICTION_RANGE,
        lookup: BlockLookup | None = None,
    ) -> DataFrame:
        """Add ``score``, its components and ``estimate``, the score clipped to ``prediction_range``.

        Unknown or null ids contribute zero bias and ``affinity``, and no pairs are dropped. If
        ``lookup`` is given, it computes the dot products, and neither the factors nor the rating
        counts are joined to the pairs.
        """
        if lookup and self.has_factors:
            joined = lookup.parts(pairs, self.users, self.movies)
            affinity = col("affinity")
        else:
            joined = pairs.join(self.side("movie"), "movie_id", "left")
            joined = joined.join(self.side("user"), "user_id", "left")
            dot_product = dot(
                "user_features", "movie_features", self.settings.get("n_factors")
            )
            affinity = dot_product if self.has_factors else lit(0.0)
        return (
            joined.withColumns(
                {
                    "known_user": expr("user_bias IS NOT NULL"),
                    "known_movie": expr("movie_bias IS NOT NULL"),
                    "global_mean": expr(double(self.global_mean)),
                    "user_bias": expr("coalesce(user_bias, 0)"),
                    "movie_bias": expr("coalesce(movie_bias, 0)"),
                    "affinity": zeroifnull(affinity),
                }
            )
            .withColumn(
                "score", expr("global_mean + user_bias + movie_bias + affinity")
            )
            .withColumn("estimate", clip("score", *prediction_range))
        )

    def estimate(
        self,
        pairs: DataFrame,
        output_col: str = "estimate",
        prediction_range: tuple[float, float] = PREDICTION_RANGE,
        lookup: BlockLookup | None = None,
    ) -> DataFrame:
        """Add the predicted rating to rows that have a ``user_id`` and a ``movie_id``."""
        return self.explain(pairs, prediction_range, lookup).selectExpr(
            *pairs.columns, f"estimate AS {output_col}"
        )

    def as_table(self) -> DataFrame:
        """Union the user and movie tables, with ``kind`` set to ``user`` or ``item``."""
        mean_expr = f"{double(self.global_mean)} AS global_mean"
        users = self.users.selectExpr("'user' AS kind", "*", mean_expr)
        return users.unionByName(
            self.movies.selectExpr("'item' AS kind", "*", mean_expr)
        )

    def save(self, path: str) -> "RatingModel":
        """Write the complete model, publish it to ``path`` and return the saved copy."""
        spark = self.users.sparkSession
        summary = spark.range(1, numPartitions=1).selectExpr(
            f"{double(self.global_mean)} AS global_mean",
            f"{quote(json.dumps(self.settings))} AS settings",
        )
        tables = {"users": self.users, "movies": self.movies, "summary": summary}
        publish(spark, tables, path, write=store)
        return RatingModel.load(spark, path)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a complete model exists at ``path``."""
        return exists(spark, resolve_published_path(spark, path, "summary"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "RatingModel":
        """Load a saved model."""

        def read_table(name: str) -> DataFrame:
            return spark.read.parquet(
                resolve_published_path(spark, path, name), recursiveFileLookup=True
            )

        summary, users, movies = run_in_parallel(
            spark,
            lambda: read_table("summary").first(),
            lambda: read_table("users"),
            lambda: read_table("movies"),
        )
        return RatingModel(
            summary.global_mean, users, movies, json.loads(summary.settings)
        )

    @staticmethod
    def add_users(path: str, users: DataFrame) -> "RatingModel":
        """Append new users to a saved model in a single rename, without rewriting existing rows."""
        spark = users.sparkSession
        staging_dir = UniqueDirectory(spark, f"{path}/_staged", prefix="added-")
        users.join(
            RatingModel.load(spark, path).users, "id", "left_anti"
        ).write.parquet(staging_dir.path)
        rename(
            spark,
            staging_dir.path,
            f"{resolve_published_path(spark, path, 'users')}/{staging_dir.name}",
        )
        return RatingModel.load(spark, path)
