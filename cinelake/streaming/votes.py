"""Incremental vote counts and averages, using each user's latest rating per movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cinelake.operators.ratings import get_latest_ratings, filter_valid_ratings
from cinelake.sources.storage import materialize, resolve_output_path
from cinelake.sources.versioned import VersionedTable
from cinelake.streaming.runner import StreamingJob


class MovieVotes(StreamingJob):
    """Maintains each user's latest ratings and the per-movie vote totals in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.current = VersionedTable(
            spark,
            f"{folder}/current",
            "user_id bigint, movie_id bigint, rating double, rated_at bigint",
            keys=("user_id", "movie_id"),
        )
        self.votes = VersionedTable(
            spark,
            f"{folder}/votes",
            "movie_id bigint, vote_count bigint, total double, last_rated_at bigint",
            keys=("movie_id",),
            combine=_aggregate_votes,
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        """Retract the previous rating of each affected (user, movie) pair and add the latest."""
        ratings = filter_valid_ratings(batch).drop("export_date")
        affected_keys = ratings.select(*self.current.keys)
        previous = materialize(
            self.current.read(before=version, matching=affected_keys)
        )
        latest = self.current.commit(
            get_latest_ratings(previous.unionByName(ratings)), version
        )
        self.votes.commit(
            _to_vote_deltas(latest, 1).union(_to_vote_deltas(previous, -1)), version
        )

    def read(self) -> DataFrame:
        """Return the current vote count, vote average and last rating time per movie."""
        return self.votes.read().selectExpr(
            "movie_id",
            "vote_count",
            "total / vote_count AS vote_average",
            "last_rated_at",
        )


def _to_vote_deltas(ratings: DataFrame, sign: int) -> DataFrame:
    return ratings.selectExpr(
        "movie_id",
        f"{sign}L AS vote_count",
        f"{sign} * rating AS total",
        "rated_at AS last_rated_at",
    )


def _aggregate_votes(votes: DataFrame) -> DataFrame:
    return votes.groupBy("movie_id").agg(
        expr("sum(vote_count) AS vote_count"),
        expr("sum(total) AS total"),
        expr("max(last_rated_at) AS last_rated_at"),
    )


def stream_movie_votes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each movie's vote count and vote average from the ratings stream."""
    job = MovieVotes(spark, resolve_output_path(spark, output_dir, "movie_votes"))
    job.run(data_dir, inbox)
    return job.read()
