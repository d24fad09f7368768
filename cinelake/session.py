"""Helpers for Spark session setup, partitioning and concurrent job submission."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results. They let adaptive query execution split every skewed join,
# keep generated code cached in long jobs, and disable PySpark's per-expression call site tracking.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(app_name: str = "cinelake") -> SparkSession.Builder:
    """Return a tuned session builder; the caller sets master, memory and shuffle partitions."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def estimate_num_partitions(rows: DataFrame, rows_per_task: int) -> int:
    """Estimate partitions by row count, for fan-out steps whose input size understates the work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, 1 + rows.count() // rows_per_task)


def spread(rows: DataFrame, min_tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using ``min_tasks`` partitions if the session default is lower."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(min_tasks, *keys)
        if min_tasks > shuffle_partitions
        else rows.repartition(*keys)
    )


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    ``at_once`` limits concurrency; by default all actions run at the same time.
    """
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        # Wrap each action separately: threads that share a wrapper also share their job properties.
        wrapped_actions = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]
