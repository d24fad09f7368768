"""Tables maintained incrementally with upserts instead of full rebuilds.

Each merge keeps the highest-ranked row per key under a fixed ordering, so merges are idempotent and
independent of batching and arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from cinelake.operators import cleaning
from cinelake.operators.films import first_records
from cinelake.operators.ordering import top_per_group
from cinelake.operators.ratings import VALID_RATING_FILTER, get_latest_ratings
from cinelake.session import run_in_parallel
from cinelake.sources.tables import SCHEMAS
from cinelake.sources.versioned import VersionedTable

_CHANGE_COLUMNS = ("update_no", "changed_at", "withdrawn")
_VALID_UPDATE_FILTER = """id IS NOT NULL AND (withdrawn
    OR release_date IS NOT NULL AND vote_average IS NOT NULL AND vote_count IS NOT NULL)"""
_CATALOG_SCHEMA = (
    "update_no bigint, changed_at timestamp_ntz, withdrawn boolean, id bigint, title string, "
    "belongs_to_collection string, genres array<string>, release_date date, tagline string, "
    "tagline_tokens array<string>, vote_average double, vote_count bigint"
)
_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint, first_export_date date"


def build_initial_catalog(movies: DataFrame) -> DataFrame:
    """Return the first clean record per id as an initial state that any update supersedes."""
    return (
        first_records(movies)
        .drop("record_no")
        .selectExpr(
            "bigint(NULL) AS update_no",
            "cast(NULL AS timestamp_ntz) AS changed_at",
            "false AS withdrawn",
            "*",
        )
    )


def clean_valid_updates(updates: DataFrame) -> DataFrame:
    """Clean and return the updates that pass validation or withdraw a parseable id."""
    valid_updates = cleaning.parse_required(updates).filter(_VALID_UPDATE_FILTER)
    return cleaning.select_movie_columns(
        cleaning.decode_names(valid_updates), keep=_CHANGE_COLUMNS
    )


def filter_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that fail validation, in their raw form."""
    parsed = cleaning.parse_required(updates.selectExpr("*", "struct(*) AS arrived"))
    return parsed.filter(f"NOT ({_VALID_UPDATE_FILTER})").select("arrived.*")


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per id.

    Withdrawals are kept as tombstones so that they supersede older, late-arriving updates.
    """
    newest_first = [desc("changed_at"), desc("update_no")]
    return top_per_group(states, ["id"], newest_first, 1).drop("place")


def apply_catalog_updates(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply all updates in one batch, with the same result as a :class:`CatalogTable` merge."""
    states = build_initial_catalog(movies).unionByName(clean_valid_updates(updates))
    return latest_states(states).filter("NOT withdrawn")


class CatalogTable:
    """Movie catalog at ``path`` with one row per id and a quarantine table for rejected updates."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.states = VersionedTable(
            spark,
            f"{path}/states",
            _CATALOG_SCHEMA,
            keys=("id",),
            combine=latest_states,
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", SCHEMAS["movie_updates"], keys=("update_no",)
        )

    def start(self, movies: DataFrame) -> DataFrame:
        """Commit clean movies as version 0 unless it already exists, and return that version."""
        return self.states.commit(build_initial_catalog(movies), version=0)

    def merge(self, updates: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert raw updates as the next or given version; return the latest valid one per id."""
        merged, _ = run_in_parallel(
            self.spark,
            lambda: self.states.commit(clean_valid_updates(updates), version),
            lambda: self.quarantine.commit(
                filter_invalid_updates(updates).distinct(), version
            ),
        )
        return merged

    def read(self) -> DataFrame:
        """Return the current catalog, excluding withdrawn movies."""
        return self.states.read().filter("NOT withdrawn")


class RatingsTable:
    """Latest rating per user and movie at ``path``, with a quarantine table for invalid rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.current = VersionedTable(
            spark,
            f"{path}/current",
            _RATINGS_SCHEMA,
            keys=("user_id", "movie_id"),
            combine=_get_latest_with_first_export,
        )
        self.quarantine = VersionedTable(
            spark,
            f"{path}/quarantine",
            f"{SCHEMAS['ratings']}, count bigint",
            keys=("export_date", "user_id", "movie_id", "rating", "rated_at"),
        )

    def merge(self, exports: DataFrame) -> None:
        """Upsert one or more complete daily exports."""
        valid_ratings = exports.filter(VALID_RATING_FILTER).withColumnRenamed(
            "export_date", "first_export_date"
        )
        rejected_counts = (
            exports.filter(f"NOT ({VALID_RATING_FILTER})")
            .groupBy(*self.quarantine.keys)
            .count()
        )
        run_in_parallel(
            self.spark,
            lambda: self.current.commit(valid_ratings),
            lambda: self.quarantine.commit(rejected_counts),
        )

    def read(self) -> DataFrame:
        """Return the current ratings."""
        return self.current.read()


def _get_latest_with_first_export(ratings: DataFrame) -> DataFrame:
    return get_latest_ratings(
        ratings, F.min("first_export_date").alias("first_export_date")
    )
