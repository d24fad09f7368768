"""Daily batch pipeline, from source CSV files to the published ranking and similarity tables."""

import logging
import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cinelake.functions.sql import quote
from cinelake.operators import neighbors, ranking
from cinelake.plans import ingest, inputs
from cinelake.session import run_in_parallel
from cinelake.sources import publishing, storage
from cinelake.sources.csv_files import read_csv

log = logging.getLogger(__name__)

# Output table names and schemas that downstream consumers depend on.
RANKING_TABLE = "movies_ranking"
SIMILARITY_TABLE = "movies_processing2"
PUBLISHED_SCHEMAS = {
    RANKING_TABLE: "id bigint, title string, score double",
    SIMILARITY_TABLE: "id bigint, title string, similar_movie_id bigint, similar_movie_name string",
}


def publish_results(
    ranking_df: DataFrame, similarity_df: DataFrame, publish_dir: str
) -> None:
    """Publish the ranking table, sorted by rank, together with the similarity table."""
    tables = {
        RANKING_TABLE: ranking_df.orderBy("place").select("id", "title", "score"),
        SIMILARITY_TABLE: similarity_df.select(
            "id", "title", "similar_movie_id", "similar_movie_name"
        ),
    }
    publishing.publish(ranking_df.sparkSession, tables, publish_dir)


def read_published_table(spark: SparkSession, publish_dir: str, name: str) -> DataFrame:
    """Read a published table with its declared schema."""
    path = publishing.resolve_published_path(spark, publish_dir, name)
    return read_csv(spark, path, PUBLISHED_SCHEMAS[name])


def read_published(spark: SparkSession, publish_dir: str) -> DataFrame:
    """Return the union of both published tables, with ``table_name`` identifying the source."""
    ranking_df, similarity_df = (
        read_published_table(spark, publish_dir, name).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in PUBLISHED_SCHEMAS
    )
    return ranking_df.unionByName(similarity_df, allowMissingColumns=True)


def describe_published(spark: SparkSession, publish_dir: str) -> DataFrame:
    """Return the header and summary statistics of each published table, read without a schema."""

    def describe_table(name: str) -> DataFrame:
        df = read_csv(
            spark, publishing.resolve_published_path(spark, publish_dir, name)
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"{quote(','.join(df.columns))} AS header",
            "count(*) AS n_rows",
            "count(DISTINCT id) AS n_ids",
            "count(*) - count(title) AS n_null_titles",
            "coalesce(sum(length(title)), 0) AS title_chars",
        )

    return reduce(DataFrame.union, map(describe_table, PUBLISHED_SCHEMAS))


class DailyRefresh:
    """A single run of the daily refresh. Rerunning with the same ``run_id`` resumes it.

    Each stage writes its table under ``work_dir/run_id``, followed by a completion marker. Only the
    marker signals success, so partial output from an interrupted stage is overwritten and never
    read. Runs with different ids are isolated, and consumers see no change until the final stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        work_dir: str | None = None,
        publish_dir: str | None = None,
        run_id: str | None = None,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.publish_dir = publish_dir or storage.fresh_folder(spark)
        self.work_dir = work_dir or storage.fresh_folder(spark)
        self.run_dir = f"{self.work_dir}/{run_id or uuid.uuid4().hex}"

    def run(self) -> None:
        """Run all incomplete stages, retrying each once on failure."""
        attempt = len(storage.list_names(self.spark, self.path("attempts"))) + 1
        storage.write_note(
            self.spark, self.path("attempts"), str(attempt), {"attempt": attempt}
        )
        log.info("attempt %d of the run in %s", attempt, self.run_dir)
        for stages in (
            (self.land_movies, self.land_ratings),
            (self.clean_movies, self.clean_ratings),
            (self.ranking, self.similarity),
            (self.publish,),
        ):
            run_in_parallel(
                self.spark, *(partial(self._finish, stage, attempt) for stage in stages)
            )

    def progress(self) -> DataFrame:
        """Return each completed stage with the ``attempt`` that completed it and its row count."""
        schema = "stage string, attempt int, n_rows bigint"
        return self.spark.read.schema(schema).json(self.path("finished"))

    def path(self, name: str) -> str:
        """Return the path of a stage output or metadata directory for this run."""
        return f"{self.run_dir}/{name}"

    def land_movies(self) -> DataFrame:
        """Load all movie files into one raw table with string columns."""
        raw_df = ingest.read_movie_records(self.spark, self.input_dir).drop("adult")
        return storage.store(raw_df, self.path("land_movies"))

    def land_ratings(self) -> DataFrame:
        """Load all rating files into one raw table with string columns."""
        raw_df = ingest.read_rating_records(self.spark, self.input_dir)
        return storage.store(raw_df, self.path("land_ratings"))

    def clean_movies(self) -> DataFrame:
        """Write the cleaned, typed movies, numbered by source file and position within the file."""
        numbered_df = ingest.assign_record_numbers(self._read("land_movies"))
        return ingest.store_clean_movies(numbered_df, self.path("clean_movies"))

    def clean_ratings(self) -> DataFrame:
        """Write the cleaned, typed (user, movie, rating) triples."""
        return ingest.store_clean_ratings(
            self._read("land_ratings"), self.path("clean_ratings")
        )

    def ranking(self) -> DataFrame:
        """Compute and write the weighted ranking of the cleaned movies."""
        return storage.store(
            ranking.build_ranking_table(self._read("clean_movies")),
            self.path("ranking"),
        )

    def similarity(self) -> DataFrame:
        """Compute and write the nearest neighbor of each cleaned movie."""
        similarity_df = neighbors.find_similar_movies(self._read("clean_movies"))
        return storage.store(similarity_df, self.path("similarity"))

    def publish(self) -> DataFrame:
        """Replace the previous run's cleaned tables in ``work_dir`` and its published results."""
        clean_dfs = self._read("clean_movies"), self._read("clean_ratings")
        ingest.publish_clean_tables(*clean_dfs, self.work_dir)
        publish_results(
            self._read("ranking"), self._read("similarity"), self.publish_dir
        )
        return read_published(self.spark, self.publish_dir)

    def _read(self, stage: str) -> DataFrame:
        return self.spark.read.parquet(self.path(stage))

    @storage.scratch()
    def _finish(self, stage: Callable[[], DataFrame], attempt: int) -> None:
        stage_name = stage.__name__
        marker_dir = self.path("finished")
        if storage.exists(self.spark, f"{marker_dir}/{stage_name}.json"):
            log.info("%s: finished earlier", stage_name)
            return
        try:
            n_rows = stage().count()
        except Exception:
            log.exception("%s: failed, trying once more", stage_name)
            n_rows = stage().count()
        metadata = {"stage": stage_name, "attempt": attempt, "n_rows": n_rows}
        storage.write_note(self.spark, marker_dir, f"{stage_name}.json", metadata)
        log.info("%s: %d rows", stage_name, n_rows)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    publish_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the daily refresh, or resume the run ``run_id``, and return the published tables."""
    pipeline = DailyRefresh(spark, data_dir, work_dir, publish_dir, run_id)
    pipeline.run()
    return read_published(spark, pipeline.publish_dir)


@storage.scratch()
def publish_tables(
    spark: SparkSession, data_dir: str, publish_dir: str | None = None
) -> DataFrame:
    """Publish the catalog export's ranking and similarity tables, and return their statistics."""
    publish_dir = publish_dir or storage.fresh_folder(spark)
    movies = inputs.load_materialized_movies(spark, data_dir)
    ranking_df, similarity_df = run_in_parallel(
        spark,
        lambda: ranking.build_ranking_table(movies),
        lambda: neighbors.find_similar_movies(movies),
    )
    publish_results(ranking_df, similarity_df, publish_dir)
    return describe_published(spark, publish_dir)


def refresh_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    publish_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Like :func:`daily_refresh`, but return the attempt and row count of each stage."""
    pipeline = DailyRefresh(spark, data_dir, work_dir, publish_dir, run_id)
    pipeline.run()
    return pipeline.progress()
