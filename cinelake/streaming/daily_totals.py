"""Daily rating aggregates: volume by genre and rolling weekly rankings of the most-rated movies."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, explode, expr

from cinelake.functions.times import utc_day
from cinelake.operators.ordering import top_per_group
from cinelake.operators.ratings import filter_valid_timestamps, filter_valid_ratings
from cinelake.plans import inputs
from cinelake.session import estimate_num_partitions
from cinelake.sources.storage import materialize, resolve_output_path
from cinelake.sources.versioned import VersionedTable
from cinelake.streaming.rating_files import DeduplicatedRatingsTable
from cinelake.streaming.runner import StreamingJob

_MEAN_RATING_EXPR = "total / n_ratings AS mean_rating"
# Approximate maximum number of (movie, window) pairs aggregated per task.
_TASK_ENTRIES = 1_000_000


def _aggregate_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        expr("sum(n_ratings) AS n_ratings"), expr("sum(total) AS total")
    )


def _open_daily_table(
    spark: SparkSession, path: str, key: str, key_type: str
) -> VersionedTable:
    schema = f"rating_day date, {key} {key_type}, n_ratings bigint, total double"
    keys = ("rating_day", key)

    def combine(df: DataFrame) -> DataFrame:
        return _aggregate_totals(df, *keys)

    return VersionedTable(
        spark, path, schema, keys, combine, bucket_by="unix_date(rating_day)"
    )


def _upsert_daily_totals(
    table: VersionedTable, ratings: DataFrame, version: int
) -> DataFrame:
    """Add ratings to the totals for their event date, however late, and return the deltas."""
    deltas = ratings.withColumn("rating_day", utc_day("rated_at")).selectExpr(
        *table.keys, "1L AS n_ratings", "rating AS total"
    )
    return table.commit(deltas, version)


class DailyGenreRatings(StreamingJob):
    """Maintains the count and mean of distinct ratings per UTC day and genre in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, film_genres: DataFrame):
        super().__init__(spark, folder)
        self.film_genres = film_genres
        self.seen = DeduplicatedRatingsTable(spark, f"{folder}/seen")
        self.days = _open_daily_table(spark, f"{folder}/days", "genre", "string")

    def apply(self, batch: DataFrame, version: int) -> None:
        """Deduplicate the batch against stored ratings and add the new ones to the daily totals."""
        new_ratings = self.seen.add(
            filter_valid_timestamps(filter_valid_ratings(batch)), version
        ).join(self.film_genres, "movie_id")
        _upsert_daily_totals(
            self.days, new_ratings.withColumn("genre", explode("genres")), version
        )

    def read(self) -> DataFrame:
        """Return the current rating count and mean per day and genre."""
        return self.days.read().selectExpr(
            "rating_day", "genre", "n_ratings", _MEAN_RATING_EXPR
        )


class TrendingMovies(StreamingJob):
    """Maintains the top ``k`` movies by rating count per ``n_days`` window, sliding by one day."""

    def __init__(self, spark: SparkSession, folder: str, k: int = 10, n_days: int = 7):
        super().__init__(spark, folder)
        self.k, self.n_days = k, n_days
        self.days = _open_daily_table(spark, f"{folder}/days", "movie_id", "bigint")
        self.charts = VersionedTable(
            spark,
            f"{folder}/charts",
            "window_start date, place int, movie_id bigint, n_ratings bigint, total double",
            keys=("window_start", "place"),
            bucket_by="unix_date(window_start)",
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        """Recompute the rankings of the affected windows.

        Counts never decrease, so only movies rated in this batch can newly enter a ranking.
        """
        group_keys = ["window_start", "movie_id"]
        deltas = _upsert_daily_totals(
            self.days, filter_valid_timestamps(filter_valid_ratings(batch)), version
        )
        # Safe to broadcast: at most one row per day in the 130-year range of valid timestamps.
        windows = (
            self._in_windows(deltas.select("rating_day"))
            .select("window_start")
            .distinct()
        )
        windows = broadcast(materialize(windows))
        window_days_expr = f"explode(sequence(window_start, window_start + {self.n_days - 1})) AS rating_day"
        # Read without keys to skip merging partial daily totals; the per-window sum does it anyway.
        unmerged_table = replace(self.days, keys=())
        daily_totals = materialize(
            unmerged_table.read(
                version + 1,
                deltas.select("movie_id"),
                near=windows.selectExpr(window_days_expr),
            )
        )
        daily_totals = daily_totals.repartition(
            estimate_num_partitions(daily_totals, 1 + _TASK_ENTRIES // self.n_days),
            "movie_id",
        )
        windowed_totals = self._in_windows(daily_totals).join(
            windows, "window_start", "left_semi"
        )
        previous_top_k = self.charts.read(before=version, matching=windows).drop(
            "place"
        )
        candidates = (
            self._chart(_aggregate_totals(windowed_totals, *group_keys))
            .drop("place")
            .unionByName(previous_top_k)
            .groupBy(*group_keys)
            .agg(expr("max(n_ratings) AS n_ratings"), expr("max(total) AS total"))
        )
        self.charts.commit(self._chart(candidates), version)

    def read(self) -> DataFrame:
        """Return the current ranking for each window."""
        rankings = self.charts.read()
        return rankings.selectExpr(
            "window_start", "place", "movie_id", "n_ratings", _MEAN_RATING_EXPR
        )

    def _in_windows(self, df: DataFrame) -> DataFrame:
        window_starts = ", ".join(
            f"date_sub(rating_day, {offset})" for offset in range(self.n_days)
        )
        return df.withColumn("window_start", expr(f"explode(array({window_starts}))"))

    def _chart(self, totals: DataFrame) -> DataFrame:
        return top_per_group(
            totals, ["window_start"], [desc("n_ratings"), "movie_id"], self.k
        )


def stream_daily_genre_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Compute the rating count and mean per genre and day from the ratings stream."""
    folder = resolve_output_path(spark, output_dir, "daily_genre_ratings")
    job = DailyGenreRatings(spark, folder, inputs.film_genres(spark, data_dir))
    job.run(data_dir, inbox)
    return job.read()


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Rank the ten most-rated movies per sliding seven-day window from the ratings stream."""
    job = TrendingMovies(
        spark, resolve_output_path(spark, output_dir, "trending_movies")
    )
    job.run(data_dir, inbox)
    return job.read()
