"""Data quality reports for source files, the catalog, ratings and the links between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from cinelake.functions import cells
from cinelake.functions.sql import quote
from cinelake.functions.times import utc_midnight_epoch
from cinelake.operators.cleaning import (
    MOVIE_FIELDS,
    REQUIRED_COLUMN_PARSERS,
    parse_required,
)
from cinelake.operators.ratings import COMPLETE_RATING_FILTER, VALID_RATING_FILTER
from cinelake.sources.storage import materialize

_INFERRED_TYPES = ("boolean", "integer", "decimal", "text")


def profile_table_shape(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return a single row with the row, column, cell and null counts over ``columns``."""
    non_null_count_sql = " + ".join(f"count({column})" for column in columns)
    return df.selectExpr(
        f"{quote(table_name)} AS table_name",
        "count(*) AS n_rows",
        f"{len(columns)} AS n_cols",
        f"count(*) * {len(columns)} AS n_cells",
        f"count(*) * {len(columns)} - ({non_null_count_sql}) AS n_null_cells",
    )


def infer_column_types(file_cells: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in a file's header and count its cells by type.

    ``file_cells`` is ``(file_name, record_pos, column_no, cell)`` with the header at position 0.
    """
    column_stats = (
        file_cells.withColumn("kind", when(expr("record_pos > 0"), cells.kind("cell")))
        .withColumn("header", expr("if(record_pos = 0, cell, NULL)"))
        .groupBy("file_name", "column_no", "kind", "header")
        .count()
        .groupBy("file_name", "column_no")
        .agg(
            expr("max(header) AS column_name"),
            expr("sum(if(kind IS NULL, 0, count)) AS n_cells"),
            *(
                expr(f"sum(if(kind = '{type_name}', count, 0)) AS n_{type_name}")
                for type_name in _INFERRED_TYPES
            ),
        )
        .filter("column_name IS NOT NULL")
    )
    non_empty_count_sql = " + ".join(f"n_{type_name}" for type_name in _INFERRED_TYPES)
    # Every record has at least one cell, so a file's maximum n_cells equals its record count.
    return column_stats.selectExpr(
        "file_name",
        "column_no",
        "column_name",
        f"""CASE {non_empty_count_sql}
            WHEN 0 THEN 'string'
            WHEN n_boolean THEN 'boolean'
            WHEN n_integer THEN 'bigint'
            WHEN n_integer + n_decimal THEN 'double'
            ELSE 'string'
        END AS inferred_type""",
        f"max(n_cells) OVER (PARTITION BY file_name) - ({non_empty_count_sql}) AS n_empty",
        *(f"n_{type_name}" for type_name in _INFERRED_TYPES),
    )


def find_duplicate_ids(movies: DataFrame) -> DataFrame:
    """Return ids shared by multiple clean records. ``n_versions`` is 1 for exact duplicates."""
    versions = movies.groupBy(*MOVIE_FIELDS).agg(
        expr("count(*) AS n_copies"),
        expr("min(record_no) AS first_copy"),
        expr("max(record_no) AS last_copy"),
    )
    return (
        versions.groupBy("id")
        .agg(
            expr("sum(n_copies) AS n_records"),
            expr("count(*) AS n_versions"),
            expr("min(first_copy) AS first_record_no"),
            expr("max(last_copy) AS last_record_no"),
            expr("min(vote_count) AS min_vote_count"),
            expr("max(vote_count) AS max_vote_count"),
        )
        .filter("n_records > 1")
    )


def compute_export_quality_metrics(ratings: DataFrame) -> DataFrame:
    """Count incomplete, off-scale, undated, late and redelivered rows per daily rating export."""
    is_late = col("rated_at") < utc_midnight_epoch("date_sub(export_date, 1)")
    export_metrics = ratings.groupBy("export_date").agg(
        expr("count(*) AS n_rows"),
        expr(f"count_if(NOT ({COMPLETE_RATING_FILTER})) AS n_missing"),
        expr(
            f"count_if({COMPLETE_RATING_FILTER} AND NOT ({VALID_RATING_FILTER})) AS n_off_scale"
        ),
        expr(f"count_if({VALID_RATING_FILTER}) AS n_usable"),
        expr("count_if(rated_at IS NULL) AS n_undated"),
        count_if(is_late).alias("n_late"),
    )
    first_seen_counts = (
        ratings.groupBy("user_id", "movie_id", "rating", "rated_at")
        .agg(F.min("export_date").alias("export_date"))
        .groupBy("export_date")
        .agg(count("*").alias("n_originals"))
    )
    return (
        export_metrics.join(first_seen_counts, "export_date", "left")
        .withColumn("n_redelivered", expr("n_rows - coalesce(n_originals, 0)"))
        .drop("n_originals")
    )


def compute_link_coverage(
    ratings: DataFrame, links: DataFrame, raw_movies: DataFrame
) -> DataFrame:
    """Report whether each rated movie links to a clean catalog record, or why it does not."""
    rating_counts = (
        ratings.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"))
    )
    parsed_links = links.select(
        "movie_id",
        cells.integer("catalog_id").alias("catalog_id"),
        lit(True).alias("has_link"),
    )
    is_valid = " AND ".join(
        f"{column} IS NOT NULL" for column in REQUIRED_COLUMN_PARSERS
    )
    exported_ids = materialize(
        parse_required(raw_movies)
        .groupBy(col("id").alias("catalog_id"))
        .agg(expr(f"bool_or({is_valid}) AS is_clean"))
    )
    return (
        rating_counts.join(parsed_links, "movie_id", "left")
        .join(exported_ids, "catalog_id", "left")
        .selectExpr(
            "movie_id",
            "catalog_id",
            "n_ratings",
            """CASE
                WHEN has_link IS NULL THEN 'no_link'
                WHEN catalog_id IS NULL THEN 'bad_link'
                WHEN is_clean IS NULL THEN 'not_in_export'
                WHEN NOT is_clean THEN 'rejected'
                ELSE 'linked'
            END AS status""",
        )
    )
