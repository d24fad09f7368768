"""Sessionization of user ratings, for detecting bulk rating activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from cinelake.functions.times import SECONDS_PER_DAY
from cinelake.operators.hot_keys import HotKeys
from cinelake.operators.ratings import filter_valid_timestamps, filter_valid_ratings
from cinelake.sources.storage import materialize, resolve_output_path
from cinelake.sources.versioned import VersionedTable
from cinelake.streaming.runner import StreamingJob


class RatingSessions(StreamingJob):
    """Maintains user sessions in ``folder``; over ``gap`` seconds of inactivity ends a session.

    Ratings are pre-aggregated per movie and *slot*, a tumbling window of ``gap`` seconds, since a
    slot never spans two sessions. Sorting a user's slots is then bounded by the time range rather
    than by their number of ratings.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: int = 1800):
        super().__init__(spark, folder)
        self.gap = gap
        self.activity = VersionedTable(
            spark,
            f"{folder}/activity",
            "user_id bigint, slot bigint, movie_id bigint, "
            "first_at bigint, last_at bigint, n_ratings bigint, total double",
            bucket_by=f"first_at DIV {SECONDS_PER_DAY}",
        )
        self.sessions = VersionedTable(
            spark,
            f"{folder}/sessions",
            "user_id bigint, started_at bigint, ended_at bigint, "
            "n_ratings bigint, n_movies bigint, mean_rating double",
            keys=("user_id", "started_at"),
            bucket_by="xxhash64(user_id)",
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        """Recompute the sessions affected by the batch from their stored and new activity."""
        new_activity = self.activity.commit(
            self._per_slot(filter_valid_timestamps(filter_valid_ratings(batch))),
            version,
        )
        affected_sessions = materialize(self._touched_sessions(new_activity, version))
        activity = materialize(
            self._activity_in(affected_sessions, version)
        ).unionByName(new_activity)
        updated_sessions = self._sessions(activity)
        keys = list(self.sessions.keys)
        # If a session's start time changed, the full join writes a null tombstone for its old key.
        self.sessions.commit(
            updated_sessions.join(affected_sessions.select(keys), keys, "full"), version
        )

    def read(self) -> DataFrame:
        """Return the current sessions, excluding tombstones."""
        return self.sessions.read().filter("n_ratings IS NOT NULL")

    def _per_slot(self, ratings: DataFrame) -> DataFrame:
        slot = expr(f"rated_at DIV {self.gap} AS slot")
        return ratings.groupBy("user_id", slot, "movie_id").agg(
            expr("min(rated_at) AS first_at"),
            expr("max(rated_at) AS last_at"),
            expr("count(*) AS n_ratings"),
            expr("sum(rating) AS total"),
        )

    def _touched_sessions(self, new_activity: DataFrame, version: int) -> DataFrame:
        day = expr(f"first_at DIV {SECONDS_PER_DAY} AS day")
        daily_bounds = new_activity.groupBy("user_id", day).agg(
            F.min("first_at").alias("earliest"), F.max("last_at").alias("latest")
        )
        stored_sessions = self.sessions.read(
            before=version, matching=new_activity.select("user_id")
        )
        return (
            _explode_session_days(stored_sessions, margin=self.gap)
            .join(daily_bounds, ["user_id", "day"])
            .filter(
                f"ended_at >= earliest - {self.gap} AND started_at <= latest + {self.gap}"
            )
            .select("user_id", "started_at", "ended_at")
            .distinct()
        )

    def _activity_in(self, sessions: DataFrame, version: int) -> DataFrame:
        session_days = _explode_session_days(sessions, margin=0)
        day_starts = session_days.selectExpr(f"day * {SECONDS_PER_DAY} AS first_at")
        stored_activity = self.activity.read(before=version, near=day_starts)
        return (
            stored_activity.withColumn("day", expr(f"first_at DIV {SECONDS_PER_DAY}"))
            .join(session_days, ["user_id", "day"])
            .filter("first_at BETWEEN started_at AND ended_at")
            .select(stored_activity.columns)
        )

    def _sessions(self, activity: DataFrame) -> DataFrame:
        """Sessionize with one shuffle by user; if any user is a hot key, sort only the slots."""
        if HotKeys(activity, "user_id").n_salts:
            slots = activity.groupBy("user_id", "slot").agg(
                expr("min(first_at) AS first_at"), expr("max(last_at) AS last_at")
            )
            session_starts = self._with_starts(slots).select(
                "user_id", "slot", "started_at"
            )
            sessionized = activity.join(session_starts, ["user_id", "slot"])
        else:
            sessionized = self._with_starts(activity)
        return sessionized.groupBy("user_id", "started_at").agg(
            expr("max(last_at) AS ended_at"),
            expr("sum(n_ratings) AS n_ratings"),
            expr("count(DISTINCT movie_id) AS n_movies"),
            expr("sum(total) / sum(n_ratings) AS mean_rating"),
        )

    def _with_starts(self, intervals: DataFrame) -> DataFrame:
        """Add the session start time, ``started_at``, to each ``[first_at, last_at]`` interval."""
        window_spec = "PARTITION BY user_id ORDER BY first_at"
        over_preceding = (
            f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        continues_session = expr(
            f"first_at - max(last_at) {over_preceding} <= {self.gap}"
        )
        started_at = expr(f"max(if(continues, NULL, first_at)) OVER ({window_spec})")
        return intervals.withColumn("continues", continues_session).withColumn(
            "started_at", started_at
        )


def _explode_session_days(sessions: DataFrame, margin: int) -> DataFrame:
    """Explode each session into one row per ``day`` it overlaps, padded by ``margin`` seconds."""
    start_expr = f"started_at - {margin}"
    end_expr = f"ended_at + {margin}"
    days_expr = f"sequence(({start_expr}) DIV {SECONDS_PER_DAY}, ({end_expr}) DIV {SECONDS_PER_DAY})"
    return sessions.withColumn("day", explode(expr(days_expr)))


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Sessionize the ratings stream by user; late-arriving rows may merge existing sessions."""
    job = RatingSessions(
        spark, resolve_output_path(spark, output_dir, "rating_sessions")
    )
    job.run(data_dir, inbox)
    return job.read()
