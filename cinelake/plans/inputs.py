"""Loaders for the input tables shared by most jobs.

If a data directory has no raw tables, the loaders fall back to the clean tables from a daily run.
"""

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import cleaning, films, ratings
from cinelake.sources.publishing import resolve_published_path
from cinelake.sources.storage import exists, materialize
from cinelake.sources.tables import read_table, table_path

# Downstream jobs expect the clean tables under these names.
CLEAN_MOVIES_TABLE = "movies_processing1"
CLEAN_RATINGS_TABLE = "ratings_processing1"


def _read_clean_fallback(
    spark: SparkSession, data_dir: str, raw_table: str, clean_table: str
) -> DataFrame | None:
    if exists(spark, table_path(data_dir, raw_table)):
        return None
    path = resolve_published_path(spark, data_dir, clean_table)
    return spark.read.parquet(path) if exists(spark, path) else None


def movies(spark: SparkSession, data_dir: str, *raw_columns: str) -> DataFrame:
    """Load the clean catalog plus any ``raw_columns``. Only the columns a job uses are decoded."""
    if (
        clean_movies := _read_clean_fallback(
            spark, data_dir, "movies_raw", CLEAN_MOVIES_TABLE
        )
    ) and not raw_columns:
        return clean_movies
    raw_movies = read_table(spark, data_dir, "movies_raw")
    return cleaning.clean_movies(raw_movies, keep=("record_no", *raw_columns))


def load_materialized_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the clean catalog so that repeated reads decode it only once."""
    return materialize(movies(spark, data_dir).drop("tagline"))


def load_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ratings, including invalid ones. The clean fallback table has no timestamps."""
    clean_ratings = _read_clean_fallback(
        spark, data_dir, "ratings", CLEAN_RATINGS_TABLE
    )
    return clean_ratings or read_table(spark, data_dir, "ratings")


def usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings with non-null user and movie ids and a value on the rating scale."""
    return ratings.filter_valid_ratings(load_all_ratings(spark, data_dir))


def film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct genres for each linked ``movie_id``."""
    return films.film_genres(
        read_table(spark, data_dir, "movie_links"), movies(spark, data_dir)
    )
