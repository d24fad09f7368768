"""Publish a set of tables under fixed names without exposing partial writes.

A *release* is first staged in full under ``base/_incoming``. A ``ready`` marker then commits it,
and its tables are renamed into place. If the process is killed between renames,
:func:`resolve_published_path` still resolves every table of the committed release, and the next
publish completes the renames.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cinelake.session import run_in_parallel
from cinelake.sources import storage
from cinelake.sources.csv_files import write_csv

_READY_MARKER = "ready"

# Files published by this process, keyed by directory. Files from other processes are never deleted.
_own_files: dict[str, list[str]] = {}


def publish(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    base: str,
    write: Callable[[DataFrame, str], object] = write_csv,
) -> None:
    """Replace the directory ``base/<name>`` for each table, by default as CSV with a header.

    A failed write leaves the previous versions untouched, and a failed rename is rolled back.
    Replaced versions are deleted if this process wrote them. Those from another run are moved to
    ``base/_replaced``, for a retention policy to expire. Concurrent publishers are not supported.
    """
    for pending_release in _list_ready_releases(spark, base):
        names = storage.read_metadata(
            spark, f"{base}/_incoming/{pending_release}", _READY_MARKER
        )["tables"]
        for move in _iter_pending_renames(
            spark, base, names, pending_release, f"{base}/_replaced/{pending_release}"
        ):
            storage.rename(spark, *move)

    timestamp_prefix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-"
    staging_dir = storage.UniqueDirectory(spark, f"{base}/_incoming", timestamp_prefix)
    backup_dir = storage.UniqueDirectory(spark, f"{base}/_replaced", timestamp_prefix)
    target_dirs = [f"{base}/{name}" for name in tables]
    can_delete_backup = all(
        _is_managed_or_absent(spark, folder) for folder in target_dirs
    )
    completed_moves = []
    try:
        write_actions = (
            partial(write, tables[name], f"{staging_dir.path}/{name}")
            for name in tables
        )
        run_in_parallel(spark, *write_actions)
        storage.write_note(
            spark, staging_dir.path, _READY_MARKER, {"tables": list(tables)}
        )
        for move in _iter_pending_renames(
            spark, base, tables, staging_dir.name, backup_dir.path
        ):
            storage.rename(spark, *move)
            completed_moves.append(move)
    except Exception:
        for source, target in reversed(completed_moves):
            storage.rename(spark, target, source)
        staging_dir.remove()
        raise
    staging_dir.remove()
    if can_delete_backup:
        backup_dir.remove()
    _own_files.update(
        {folder: storage.list_names(spark, folder) for folder in target_dirs}
    )


def resolve_published_path(spark: SparkSession, base: str, name: str) -> str:
    """Return a published table's current path, even if its publisher was killed between renames."""
    staged_paths = (
        f"{base}/_incoming/{release}/{name}"
        for release in _list_ready_releases(spark, base)
    )
    return next(
        (path for path in staged_paths if storage.exists(spark, path)), f"{base}/{name}"
    )


def _list_ready_releases(spark: SparkSession, base: str) -> list[str]:
    releases = storage.list_names(spark, f"{base}/_incoming")
    return [
        name
        for name in releases
        if storage.exists(spark, f"{base}/_incoming/{name}/{_READY_MARKER}")
    ]


def _iter_pending_renames(
    spark: SparkSession, base: str, names: Iterable[str], release: str, replaced: str
) -> Iterator[tuple[str, str]]:
    """Yield the ``(source, target)`` renames still needed to move a release into place."""
    for name in names:
        staged_path = f"{base}/_incoming/{release}/{name}"
        if storage.exists(spark, staged_path):
            if storage.exists(spark, f"{base}/{name}"):
                yield f"{base}/{name}", f"{replaced}/{name}"
            yield staged_path, f"{base}/{name}"


def _is_managed_or_absent(spark: SparkSession, folder: str) -> bool:
    is_managed = storage.list_names(spark, folder) == _own_files.get(folder)
    return is_managed or not storage.exists(spark, folder)
