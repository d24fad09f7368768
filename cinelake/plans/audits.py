"""Data quality reports for the source data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import quality
from cinelake.operators.cleaning import MOVIE_FIELDS
from cinelake.plans import inputs
from cinelake.sources import csv_files
from cinelake.sources.tables import MOVIE_COLUMNS, read_table


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source file and count the values of each type."""

    def profile_source(export_name: str, source_name: str) -> DataFrame:
        path = csv_files.resolve_source_path(spark, data_dir, source_name)
        cells = csv_files.parse_csv_cells(csv_files.read_source_text(spark.read, path))
        column_types = quality.infer_column_types(cells)
        return column_types.selectExpr(f"'{export_name}' AS export", "*")

    return profile_source("movies", "movie_files").union(
        profile_source("ratings", "rating_files")
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, cells and nulls of movies and ratings, before and after cleaning."""
    ratings = read_table(spark, data_dir, "ratings")
    rating_columns = ("user_id", "movie_id", "rating")
    shapes = [
        quality.profile_table_shape(
            read_table(spark, data_dir, "movies_raw"), "raw_movies", MOVIE_COLUMNS
        ),
        quality.profile_table_shape(
            inputs.movies(spark, data_dir), "clean_movies", MOVIE_FIELDS
        ),
        quality.profile_table_shape(
            ratings, "raw_ratings", (*rating_columns, "rated_at")
        ),
        quality.profile_table_shape(ratings, "clean_ratings", rating_columns),
    ]
    return reduce(DataFrame.union, shapes)


def duplicate_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie ids with exact duplicates or conflicting records after cleaning."""
    return quality.find_duplicate_ids(inputs.movies(spark, data_dir))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, out-of-range, late and redelivered rows in each daily rating export."""
    return quality.compute_export_quality_metrics(
        read_table(spark, data_dir, "ratings")
    )


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rated movies join to the clean catalog, and why the rest are unmatched."""
    table_names = ("ratings", "movie_links", "movies_raw")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return quality.compute_link_coverage(*tables)
