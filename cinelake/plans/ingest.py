"""Ingestion of source CSV files and raw exports into landing, typed and clean tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from cinelake.functions import lists
from cinelake.operators import cleaning
from cinelake.operators.ordering import number_rows
from cinelake.plans import inputs
from cinelake.sources import csv_files
from cinelake.sources.publishing import publish
from cinelake.sources.storage import resolve_output_path, store
from cinelake.sources.tables import MOVIE_COLUMNS, RATING_COLUMNS, read_table

log = logging.getLogger(__name__)

RECORD_ORDER = ("file_name", "record_pos")


def read_movie_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the source movie records as strings, with their file name and position."""
    source_path = csv_files.resolve_source_path(spark, input_dir, "movie_files")
    return csv_files.read_source_records(spark, source_path, MOVIE_COLUMNS)


def read_rating_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the source rating records as strings, with their file name."""
    source_path = csv_files.resolve_source_path(spark, input_dir, "rating_files")
    return csv_files.read_source_records(spark, source_path, RATING_COLUMNS).drop(
        "record_pos"
    )


def assign_record_numbers(records: DataFrame) -> DataFrame:
    """Select the columns used in cleaning and add a ``record_no`` ordered by file and position."""
    projected = records.select(*RECORD_ORDER, *cleaning.MOVIE_FIELDS)
    return number_rows(projected, RECORD_ORDER, "record_no").drop(*RECORD_ORDER)


def publish_clean_tables(movies: DataFrame, ratings: DataFrame, clean_dir: str) -> None:
    """Replace both clean tables under their fixed names, making ``clean_dir`` a valid data dir."""
    tables = {inputs.CLEAN_MOVIES_TABLE: movies, inputs.CLEAN_RATINGS_TABLE: ratings}
    publish(movies.sparkSession, tables, clean_dir, write=store)


def store_clean_movies(raw_movies: DataFrame, path: str) -> DataFrame:
    """Overwrite the clean movies table and log cleaning metrics without a second scan."""
    input_metrics = Observation()
    output_metrics = Observation()
    valid_movies = cleaning.valid_records(
        raw_movies.observe(input_metrics, expr("count(*) AS n_rows"))
    )
    decoded = cleaning.decode_names(valid_movies).observe(
        output_metrics,
        expr("count(*) AS n_rows"),
        expr("count(genres) - count(genre_names) AS bad_genres"),
        expr(
            "count(belongs_to_collection) - count(collection_name) AS bad_collections"
        ),
    )
    movies = store(cleaning.select_movie_columns(decoded), path)
    log.info(
        "movies: %d rows x %d columns before cleaning, %d rows x %d columns after; "
        "%d malformed genre cells, %d malformed collection cells",
        input_metrics.get["n_rows"],
        len(set(raw_movies.columns) & set(MOVIE_COLUMNS)),
        output_metrics.get["n_rows"],
        len(set(movies.columns) & set(MOVIE_COLUMNS)),
        output_metrics.get["bad_genres"],
        output_metrics.get["bad_collections"],
    )
    return movies


def store_clean_ratings(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the clean ratings table and log its row and column counts."""
    metrics = Observation()
    ratings = store(
        cleaning.clean_ratings(records).observe(metrics, expr("count(*) AS n")), path
    )
    log.info("ratings: %d rows x %d columns", metrics.get["n"], len(ratings.columns))
    return ratings


def _write_landing_table(records: DataFrame, path: str, n_columns: int) -> DataFrame:
    metrics = Observation()
    landed = csv_files.write_and_reload_csv(
        records.observe(metrics, expr("count(*) AS n")), path
    )
    log.info("landed %d cells at %s", metrics.get["n"] * n_columns, path)
    if log.isEnabledFor(logging.INFO):
        log.info("first records: %s", landed.orderBy(*RECORD_ORDER).take(3))
    return landed


def land_movie_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source movie files to one untyped landing table, dropping the ``adult`` column."""
    records = read_movie_records(spark, data_dir).drop("adult")
    return _write_landing_table(
        records,
        resolve_output_path(spark, output_dir, "landed_movies"),
        len(MOVIE_COLUMNS) - 1,
    )


def land_rating_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source rating files to a typed landing table and return per-file statistics."""
    source_path = csv_files.resolve_source_path(spark, data_dir, "rating_files")
    records = csv_files.read_source_records(spark, source_path, RATING_COLUMNS)
    parsed = cleaning.parse_ratings(records, keep=RECORD_ORDER)
    landed = _write_landing_table(
        parsed,
        resolve_output_path(spark, output_dir, "landed_ratings"),
        len(RATING_COLUMNS),
    )
    is_incomplete = (
        "user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL"
    )
    file_stats = landed.groupBy("file_name").agg(
        expr("count(*) AS n_records"),
        expr(f"count_if({is_incomplete}) AS n_incomplete"),
        expr("count(DISTINCT user_id) AS n_users"),
        expr("min(rated_at) AS first_rated_at"),
        expr("max(rated_at) AS last_rated_at"),
    )
    files = csv_files.list_source_files(spark, source_path).join(
        file_stats, "file_name", "left"
    )
    return files.fillna(0, ["n_records", "n_incomplete", "n_users"])


def clean_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean movies table used by the ranking, search and report jobs."""
    raw_movies = read_table(spark, data_dir, "movies_raw")
    return store_clean_movies(
        raw_movies, resolve_output_path(spark, output_dir, "clean_movies")
    )


def clean_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source ratings as typed ``(user_id, movie_id, rating)`` rows."""
    records = read_rating_records(spark, data_dir)
    return store_clean_ratings(
        records, resolve_output_path(spark, output_dir, "clean_ratings")
    )


def movie_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the records rejected by cleaning and return their missing and malformed fields."""
    rejects = cleaning.get_rejected_movies(read_table(spark, data_dir, "movies_raw"))
    quarantine = store(
        rejects, resolve_output_path(spark, output_dir, "rejected_movies")
    )
    return quarantine.selectExpr(
        "record_no", "id AS raw_id", "title", "missing", "malformed"
    )


def typed_movie_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full movie export with a typed schema, including nested structs and arrays."""
    parsed = cleaning.parse_movies(read_table(spark, data_dir, "movies_raw"))
    return store(parsed, resolve_output_path(spark, output_dir, "typed_movies"))


def handoff_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean movies to CSV with JSON-encoded array columns, then read them back."""
    movies = inputs.movies(spark, data_dir)
    list_columns = ("genres", "tagline_tokens")
    encoded = movies.withColumns({name: lists.encode(name) for name in list_columns})
    return (
        csv_files.write_and_reload_csv(
            encoded, resolve_output_path(spark, output_dir, "movie_handoff")
        )
        .selectExpr("*", "genres AS genres_text", "tagline_tokens AS tokens_text")
        .withColumns({name: lists.decode(name) for name in list_columns})
    )


def decode_string_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy string-encoded lists in archived exports into array columns."""
    return read_table(spark, data_dir, "archived_movies").select(
        "id",
        "title",
        lists.decode_legacy("genres").alias("genres"),
        lists.decode_legacy("tagline").alias("tagline_tokens"),
    )
