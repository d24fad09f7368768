"""Incremental genre counts over a stream of catalog updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.profiles import count_genres
from cinelake.operators.upserts import CatalogTable, latest_states
from cinelake.plans import inputs
from cinelake.sources.storage import materialize, resolve_output_path
from cinelake.sources.versioned import VersionedTable
from cinelake.streaming.runner import StreamingJob


class GenreCounts(StreamingJob):
    """Maintains the catalog and its genre counts in ``folder``."""

    table = "movie_updates"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.catalog = CatalogTable(spark, f"{folder}/catalog")
        self.counts = VersionedTable(
            spark,
            f"{folder}/counts",
            "genre string, count bigint",
            keys=("genre",),
            combine=lambda counts: counts.groupBy("genre").agg(
                F.sum("count").alias("count")
            ),
        )

    def start(self, movies: DataFrame) -> DataFrame:
        """Initialize the catalog if it does not exist and return the initial genre counts."""
        return self.counts.commit(count_genres(self.catalog.start(movies)), version=0)

    def apply(self, batch: DataFrame, version: int) -> None:
        """Retract the updated movies' previous genres from the counts and add the current ones."""
        updates = self.catalog.merge(batch, version)
        previous = self.catalog.states.read(
            before=version, matching=updates.select("id")
        )
        previous = materialize(previous)
        latest = latest_states(previous.unionByName(updates))
        added, removed = (
            count_genres(df.filter("NOT withdrawn")) for df in (latest, previous)
        )
        self.counts.commit(added.union(removed.selectExpr("genre", "-count")), version)

    def read(self) -> DataFrame:
        """Return ``(genre, count)`` for each genre currently in the catalog."""
        return self.counts.read().filter("count > 0")


def stream_genre_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Process the catalog update stream and return the initial and final count per genre."""
    job = GenreCounts(spark, resolve_output_path(spark, output_dir, "genre_counts"))
    initial_counts = job.start(inputs.movies(spark, data_dir)).toDF(
        "genre", "start_count"
    )
    job.run(data_dir, inbox)
    return initial_counts.join(
        job.read().toDF("genre", "final_count"), "genre", "full"
    ).fillna(0)
