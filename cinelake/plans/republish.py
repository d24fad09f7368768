"""Propagate incremental catalog updates to the published results between full exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from cinelake.operators import neighbors, ranking
from cinelake.operators.ordering import number_rows
from cinelake.operators.upserts import CatalogTable
from cinelake.plans import inputs, refresh
from cinelake.session import run_in_parallel
from cinelake.sources.storage import (
    fresh_folder,
    materialize_and_release_intermediates,
    materialize,
    scratch,
)
from cinelake.sources.tables import SCHEMAS, table_path
from cinelake.sources.versioned import VersionedTable

# Columns required by the ranking and similarity computations.
_CATALOG_COLUMNS = (
    "id",
    "title",
    "genres",
    "tagline_tokens",
    "vote_average",
    "vote_count",
)


class PublishedCatalog:
    """A persisted catalog that republishes its ranking and similarity tables after every merge."""

    def __init__(self, spark: SparkSession, catalog_dir: str, publish_dir: str):
        self.spark, self.publish_dir = spark, publish_dir
        self.catalog = CatalogTable(spark, catalog_dir)
        self.order = VersionedTable(
            spark, f"{catalog_dir}/order", "id bigint, exported_as bigint"
        )

    def start(self, movies: DataFrame) -> DataFrame:
        """Store the initial snapshot if none exists, and return that snapshot's similarity table.

        The snapshot's results are published only if no updates have superseded them.
        """
        self.order.commit(
            movies.groupBy("id").agg(F.min("record_no").alias("exported_as")), 0
        )
        ranking_df, similarity_df = self._results(self.catalog.start(movies))
        if self.catalog.states.next_version() == 1:
            refresh.publish_results(ranking_df, similarity_df, self.publish_dir)
        return similarity_df

    @scratch()
    def apply(self, updates_df: DataFrame) -> None:
        """Merge raw updates into the catalog and republish the results. Idempotent."""
        self.catalog.merge(updates_df)
        refresh.publish_results(*self._results(self.catalog.read()), self.publish_dir)

    def _results(self, catalog_df: DataFrame) -> list[DataFrame]:
        """Compute the ranking and similarity tables.

        Ties are broken by export order, with ids added since the export last in ascending order.
        """
        sort_keys = [asc_nulls_last("exported_as"), "id"]
        joined_df = catalog_df.select(*_CATALOG_COLUMNS).join(
            self.order.read(), "id", "left"
        )
        movies = number_rows(joined_df, sort_keys, "record_no")
        return run_in_parallel(
            self.spark,
            lambda: ranking.build_ranking_table(movies),
            lambda: materialize_and_release_intermediates(
                lambda: neighbors.find_similar_movies(movies)
            ),
        )


def refresh_from_updates(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    updates_path: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Apply catalog updates, republish, and report how each movie's nearest neighbor changed."""
    publish_dir = publish_dir or fresh_folder(spark)
    updates_path = updates_path or table_path(data_dir, "movie_updates")
    catalog = PublishedCatalog(spark, catalog_dir or fresh_folder(spark), publish_dir)
    initial_similarity_df = catalog.start(inputs.movies(spark, data_dir))
    baseline_df = materialize(
        initial_similarity_df.selectExpr(
            "id", "similar_movie_id AS old_similar_movie_id"
        )
    )
    catalog.apply(spark.read.schema(SCHEMAS["movie_updates"]).parquet(updates_path))
    ranking_df, similarity_df = (
        refresh.read_published_table(spark, publish_dir, name)
        for name in refresh.PUBLISHED_SCHEMAS
    )
    return (
        similarity_df.join(ranking_df.select("id", "score"), "id", "left")
        .join(baseline_df, "id", "full")
        .selectExpr(
            "id",
            "title",
            "score",
            "similar_movie_id",
            "similar_movie_name",
            "old_similar_movie_id",
            """CASE
                WHEN old_similar_movie_id IS NULL THEN 'added'
                WHEN similar_movie_id IS NULL THEN 'removed'
                WHEN similar_movie_id != old_similar_movie_id THEN 'rematched'
                ELSE 'kept'
            END AS change""",
        )
    )
