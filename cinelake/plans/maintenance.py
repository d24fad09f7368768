"""Incremental batch updates for the catalog and ratings tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cinelake.operators.cleaning import MOVIE_FIELDS
from cinelake.operators.quantiles import split_into_range_batches
from cinelake.operators.upserts import CatalogTable, RatingsTable
from cinelake.plans import inputs
from cinelake.sources.storage import resolve_output_path
from cinelake.sources.tables import read_table


def merge_movie_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Initialize the catalog table, then merge inserts, updates and withdrawals in batches."""
    catalog = CatalogTable(spark, resolve_output_path(spark, output_dir, "catalog"))
    catalog.start(inputs.movies(spark, data_dir))
    updates = read_table(spark, data_dir, "movie_updates")
    for batch in split_into_range_batches(updates, "update_no", n_batches):
        catalog.merge(batch)
    return catalog.read().select(*MOVIE_FIELDS, "update_no")


def merge_rating_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_recent: int = 3
) -> DataFrame:
    """Backfill the ratings table from older exports, then upsert recent ones one day at a time."""
    ratings_table = RatingsTable(
        spark, resolve_output_path(spark, output_dir, "ratings")
    )
    ratings = read_table(spark, data_dir, "ratings")
    date_col = col("export_date")
    export_dates = ratings.select(date_col).distinct().orderBy(date_col.desc())
    recent_dates = [row.export_date for row in export_dates.take(n_recent)]
    ratings_table.merge(ratings.filter(~date_col.isin(recent_dates)))
    for export_date in sorted(recent_dates):
        ratings_table.merge(ratings.filter(date_col == export_date))
    return ratings_table.read()
