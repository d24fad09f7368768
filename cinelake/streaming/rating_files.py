"""Streaming ingestion of rating CSV files into a validated, deduplicated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cinelake.functions.times import SECONDS_PER_DAY
from cinelake.operators.cleaning import parse_ratings
from cinelake.operators.ratings import VALID_RATING_FILTER
from cinelake.session import run_in_parallel
from cinelake.sources.csv_files import parse_csv_records, read_source_text
from cinelake.sources.storage import materialize, resolve_output_path
from cinelake.sources.tables import RATING_COLUMNS, build_string_schema
from cinelake.sources.versioned import VersionedTable
from cinelake.streaming.runner import StreamingJob

_ACCEPTED_RATING_FILTER = f"{VALID_RATING_FILTER} AND rated_at IS NOT NULL"


class DeduplicatedRatingsTable:
    """An append-only table of timestamped ratings that drops duplicates, however late they are."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
        self.table = VersionedTable(
            spark, path, schema, bucket_by=f"rated_at DIV {SECONDS_PER_DAY}"
        )

    def add(self, ratings: DataFrame, version: int) -> DataFrame:
        """Commit and return the distinct ratings that are not already in the table."""
        ratings = ratings.select("user_id", "movie_id", "rating", "rated_at")
        # Duplicates share a timestamp, so only the buckets for this batch's days need to be read.
        existing = self.table.read(before=version, near=ratings)
        return self.table.commit(
            ratings.distinct().join(existing, ratings.columns, "anti"), version
        )


class RatingFileIngest(StreamingJob):
    """Maintains deduplicated valid ratings and a quarantine of rejected records in ``folder``."""

    table = "rating_files"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accepted = DeduplicatedRatingsTable(spark, f"{folder}/ratings")
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            build_string_schema(["file_name", *RATING_COLUMNS]),
        )

    def source(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        """Stream the raw text of incoming CSV files or bundles."""
        return read_source_text(reader, inbox)

    def apply(self, batch: DataFrame, version: int) -> None:
        """Parse, validate and store one batch of files."""
        records = parse_csv_records(batch, RATING_COLUMNS).drop("record_pos")
        with_raw = records.selectExpr("*", "struct(*) AS raw")
        parsed = materialize(parse_ratings(with_raw, keep=["raw"]))
        rejected = parsed.filter(f"NOT ({_ACCEPTED_RATING_FILTER})").select("raw.*")
        run_in_parallel(
            self.spark,
            lambda: self.accepted.add(parsed.filter(_ACCEPTED_RATING_FILTER), version),
            lambda: self.quarantine.commit(rejected, version),
        )

    def read(self) -> DataFrame:
        """Return all accepted ratings."""
        return self.accepted.table.read()


def stream_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest the rating files as a stream, storing every valid rating exactly once."""
    job = RatingFileIngest(
        spark, resolve_output_path(spark, output_dir, "rating_ingest")
    )
    job.run(data_dir, inbox)
    return job.read()
