"""Input tables and their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Columns of the catalog and rating exports, in file order.
MOVIE_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "homepage",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "poster_path",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "status",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{name}` string" for name in columns)


FILE_BUNDLE_SCHEMA = "file_name string, csv_text string"

SCHEMAS = {
    "movies_raw": f"record_no bigint, {build_string_schema(MOVIE_COLUMNS)}",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint, export_date date",
    "movie_files": FILE_BUNDLE_SCHEMA,
    "rating_files": FILE_BUNDLE_SCHEMA,
    "movie_links": "movie_id bigint, catalog_id string",
    "movie_updates": (
        "update_no bigint, changed_at timestamp_ntz, withdrawn boolean, id string, "
        "belongs_to_collection string, genres string, release_date string, tagline string, "
        "title string, vote_average string, vote_count string"
    ),
    "archived_movies": "id bigint, title string, genres string, tagline string",
    "prediction_requests": (
        "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
