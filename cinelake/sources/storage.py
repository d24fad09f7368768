"""Shared storage for intermediate tables that survive executor loss, plus file system helpers.

Paths may be on any Hadoop file system. Only directories named by this process can be deleted.
"""

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary, WeakSet

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class UniqueDirectory:
    """A randomly named directory under ``parent``, so it never holds another writer's files."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self._spark = spark
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Recursively delete the directory if it exists."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


_materialized_dirs: WeakKeyDictionary[DataFrame, UniqueDirectory] = WeakKeyDictionary()
_pinned: WeakSet[DataFrame] = WeakSet()
_intermediate_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch", default=None
)
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory. If neither is set, a local session uses a
    temporary directory and any other session raises ``RuntimeError``.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="cinelake-"))
    return f"{checkpoint_dir or sc.getCheckpointDir()}/cinelake-{sc.applicationId}"


def fresh_folder(spark: SparkSession) -> str:
    """Return a unique path under the application's checkpoint directory."""
    return f"{get_app_checkpoint_dir(spark)}/{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, defaulting to a new unique directory."""
    return f"{output_dir or fresh_folder(spark)}/{name}"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files on completion rather than at garbage collection.

    The session's original setting is restored when the last concurrent write finishes.
    """
    with _active_writes_lock:
        n_writes, original_setting = _active_writes.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_KEY),
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
        _active_writes[spark] = n_writes + 1, original_setting
    try:
        yield
    finally:
        with _active_writes_lock:
            n_writes, original_setting = _active_writes.pop(spark)
            if n_writes > 1:
                _active_writes[spark] = n_writes - 1, original_setting
            else:
                spark.conf.set(SHUFFLE_CLEANUP_KEY, original_setting)


def store(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        frame.write.parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, truncating its lineage.

    Unlike ``checkpoint()``, the result is columnar and has accurate size statistics, so later reads
    are pruned and Spark picks join strategies from actual sizes instead of estimates.
    """
    spark = frame.sparkSession
    table_dir = UniqueDirectory(spark, get_app_checkpoint_dir(spark))
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    with _shuffle_cleanup_enabled(spark):
        writer.parquet(table_dir.path)
    materialized_df = spark.read.schema(frame.schema).parquet(table_dir.path)
    _materialized_dirs[materialized_df] = table_dir
    if (intermediates := _intermediate_tables.get()) is not None:
        intermediates.append(materialized_df)
    return materialized_df


def pin(frame: DataFrame) -> DataFrame:
    """Eagerly persist a DataFrame to executor disk, so later steps can reuse its partitioning."""
    frame.persist(StorageLevel.DISK_ONLY).count()
    _pinned.add(frame)
    if (intermediates := _intermediate_tables.get()) is not None:
        intermediates.append(frame)
    return frame


def release(*tables: DataFrame) -> None:
    """Delete or unpersist results of :func:`materialize` or :func:`pin`; ignore other inputs."""
    for df in tables:
        if table_dir := _materialized_dirs.pop(df, None):
            table_dir.remove()
        if df in _pinned:
            _pinned.discard(df)
            df.unpersist()


@contextmanager
def scratch() -> Iterator[None]:
    """Track the DataFrames materialized or pinned in this block and release them on exit."""
    intermediates = []
    token = _intermediate_tables.set(intermediates)
    try:
        yield
    finally:
        _intermediate_tables.reset(token)
        release(*intermediates)


def materialize_and_release_intermediates(
    build_df: Callable[[], DataFrame],
) -> DataFrame:
    """Materialize the result of ``build_df`` and release the intermediate tables it created."""
    outer_context = copy_context()
    with scratch():
        return outer_context.run(materialize, build_df())


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a hint to a stored table for a join with exploded rows, whose size Spark underestimates.

    The table is broadcast if its files are within the session's broadcast threshold. Otherwise both
    sides are shuffled for a sort-merge join and adaptive query execution splits skewed partitions.
    The exploded side is never broadcast.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.hint("broadcast" if size_bytes <= threshold else "merge")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme of the file system that Spark would use."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def write_note(
    spark: SparkSession, folder: str, name: str, content: dict[str, Any]
) -> None:
    """Atomically write a small JSON metadata file. An existing file is never overwritten."""
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    rename(spark, temp_path, f"{folder}/{name}")


def read_metadata(spark: SparkSession, folder: str, name: str) -> dict[str, Any]:
    """Read a JSON metadata file written by :func:`write_note`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
