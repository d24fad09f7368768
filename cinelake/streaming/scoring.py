"""Streaming inference and incremental updates for rating models."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cinelake.operators.biases import fit_biases
from cinelake.operators.factors import fit_factors, fold_in
from cinelake.operators.rating_model import FACTOR_COLUMNS, RatingModel
from cinelake.operators.ratings import filter_valid_ratings
from cinelake.plans import inputs
from cinelake.sources.storage import materialize, resolve_output_path, scratch
from cinelake.sources.versioned import VersionedTable
from cinelake.streaming.runner import StreamingJob, split_into_micro_batches

_RESPONSE_SCHEMA = (
    "request_id bigint, user_id bigint, movie_id bigint, "
    "known_user boolean, known_movie boolean, estimate double"
)
_FACTOR_SCHEMA = "id bigint, n_ratings bigint, bias double, features array<float>"


class RequestScorer(StreamingJob):
    """Scores each request exactly once, writing predictions to ``folder`` via Spark's file sink."""

    table = "prediction_requests"

    def __init__(self, spark: SparkSession, folder: str, model: RatingModel):
        super().__init__(spark, folder)
        self.model = model

    def sink(self, rows: DataFrame) -> DataStreamWriter:
        """Join the requests with the model's tables and append the predictions."""
        predictions = self.model.explain(rows).select(
            "request_id", "user_id", "movie_id", "known_user", "known_movie", "estimate"
        )
        return predictions.writeStream.format("parquet").option(
            "path", f"{self.folder}/answers"
        )

    def read(self) -> DataFrame:
        """Return all predictions written so far."""
        return self.spark.read.schema(_RESPONSE_SCHEMA).parquet(
            f"{self.folder}/answers"
        )


class IncrementalModelUpdater(StreamingJob):
    """Incrementally updates a factor model in ``folder`` between full retraining runs.

    Each batch updates the affected users first and then the affected movies, including new ones.
    The global mean stays fixed at the trained model's value.
    """

    def __init__(self, spark: SparkSession, folder: str, trained: RatingModel):
        super().__init__(spark, folder)
        self.trained = trained
        self.users = VersionedTable(
            spark, f"{folder}/users", _FACTOR_SCHEMA, keys=("id",)
        )
        self.movies = VersionedTable(
            spark, f"{folder}/movies", _FACTOR_SCHEMA, keys=("id",)
        )

    def start(self) -> None:
        """Commit the trained model as version 0 if that version does not exist."""
        self.users.commit(self.trained.users, version=0)
        self.movies.commit(self.trained.movies, version=0)

    def apply(self, batch: DataFrame, version: int) -> None:
        """Fold one batch of ratings into the user and movie factors."""
        ratings = filter_valid_ratings(batch)
        users, movies = (
            materialize(
                table.read(before=version, matching=ratings.selectExpr(f"{key} AS id"))
            )
            for table, key in ((self.users, "user_id"), (self.movies, "movie_id"))
        )
        batch_model = replace(self.trained, users=users, movies=movies)
        users = self.users.commit(fold_in(batch_model, ratings, "user"), version)
        self.movies.commit(
            fold_in(replace(batch_model, users=users), ratings, "movie"), version
        )

    def read(self) -> RatingModel:
        """Return the model as of the last fully committed batch."""
        next_version = self.movies.next_version()
        return replace(
            self.trained,
            users=self.users.read(before=next_version),
            movies=self.movies.read(),
        )


@scratch()
def _load_or_train_model(path: str, fit: Callable, ratings: DataFrame) -> RatingModel:
    if RatingModel.is_saved(ratings.sparkSession, path):
        return RatingModel.load(ratings.sparkSession, path)
    return fit(ratings).save(path)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Score the prediction request stream with the baseline model saved by the first run."""
    folder = resolve_output_path(spark, output_dir, "request_scoring")
    model = _load_or_train_model(
        f"{folder}/model", fit_biases, inputs.usable_ratings(spark, data_dir)
    )
    job = RequestScorer(spark, folder, model)
    job.run(data_dir, inbox)
    return job.read()


def stream_mf_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update a saved factor model from the ratings stream, training it first if needed.

    With an ``inbox``, the initial training uses all stored ratings. A backfill trains on the first
    micro-batch and streams the rest.
    """
    folder = resolve_output_path(spark, output_dir, "model_updates")
    ratings = inputs.usable_ratings(spark, data_dir)
    training_ratings, *remaining_batches = (
        [ratings] if inbox else split_into_micro_batches(ratings, "ratings")
    )
    job = IncrementalModelUpdater(
        spark,
        folder,
        _load_or_train_model(f"{folder}/trained", fit_factors, training_ratings),
    )
    job.start()
    if inbox:
        job.catch_up(inbox)
    else:
        job.backfill(remaining_batches)
    return job.read().as_table().select(*FACTOR_COLUMNS)
