"""A versioned Parquet table that commits changes in batches, for merges and streaming sinks."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from cinelake.sources import storage

N_BUCKETS = 1024

# Small Parquet pages allow fine-grained data skipping when filtering by bucket.
_PAGE_ROWS = 1024
_MAX_RANGES = 64

# Maps each bucket to the layers that contain its rows, oldest first. Version v writes its changes
# as layer 2v and its compacted buckets as layer 2v + 1.
BucketLayout = dict[int, list[int]]


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores each version as a folder of changes, visible once its commit file exists.

    Commits are atomic and idempotent: partial writes are never read, and recommitting a version is
    a no-op. Reads return one row per value of ``keys``: the latest, or the result of aggregating
    with ``combine``, which must be commutative and associative. Without keys it is append-only.

    Rows are clustered into buckets by the integer expression ``bucket_by``, by default a hash of
    the keys. A batch reads only the affected buckets and compacts only those that span more than
    ``snapshot_every`` folders. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 32
    bucket_by: str | None = None

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        return max(self._committed(), default=-1) + 1

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, or the table state prior to version ``before``.

        ``near`` prunes the scan to the buckets of its rows. ``matching`` holds key column values
        and also filters to the rows with those values. Both need the columns used by ``bucket_by``.
        """
        layout, near = self._layout(before), matching if near is None else near
        if layout and near is not None:
            layout = {
                bucket: layout[bucket]
                for bucket in self._buckets(near)
                if bucket in layout
            }
        return self._resolve(layout, matching)

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` as the given version (default: the next) and return that version's rows."""
        version = self.next_version() if version is None else version
        change_layer = 2 * version
        snapshot_layer = 2 * version + 1
        if not storage.exists(self.spark, f"{self.path}/commits/{version:09d}"):
            layout = self._layout(before=version)
            for bucket in self._write(
                self.combine(df) if self.combine else df, change_layer
            ):
                layout.setdefault(bucket, []).append(change_layer)
            if to_compact := {
                b: layers
                for b, layers in layout.items()
                if len(layers) > self.snapshot_every
            }:
                self._write(self._resolve(to_compact), snapshot_layer)
                layout |= {bucket: [snapshot_layer] for bucket in to_compact}
            metadata = {"version": version, "layout": layout}
            storage.write_note(
                self.spark, f"{self.path}/commits", f"{version:09d}", metadata
            )
        return self._load([change_layer]).drop("_layer", "_bucket")

    def expired_folders(self) -> list[str]:
        """List folders that retention can delete without breaking reads or a last-batch replay."""
        last_version = self.next_version() - 1
        required_layers = chain(
            [0, 2 * last_version],
            *self._layout().values(),
            *self._layout(last_version).values(),
        )
        retained_folders = set(map(self._folder, required_layers))
        all_folders = (
            f"{self.path}/{subdir}/{name}"
            for subdir in ("changes", "snapshots")
            for name in storage.list_names(self.spark, f"{self.path}/{subdir}")
        )
        return [folder for folder in all_folders if folder not in retained_folders]

    def _bucket(self, layer: int = 0) -> str:
        # Without a clustering key, bucket by version range so each bucket is compacted only once.
        version_group = layer // 2 // (self.snapshot_every + 1)
        default_expr = (
            f"xxhash64({', '.join(self.keys)})" if self.keys else version_group
        )
        return f"int(pmod(coalesce({self.bucket_by or default_expr}, 0), {N_BUCKETS})) AS _bucket"

    def _buckets(self, df: DataFrame, layer: int = 0) -> list[int]:
        return [
            bucket
            for (bucket,) in df.selectExpr(self._bucket(layer)).distinct().collect()
        ]

    def _folder(self, layer: int) -> str:
        return f"{self.path}/{'snapshots' if layer % 2 else 'changes'}/{layer // 2:09d}"

    def _committed(self) -> list[int]:
        return list(map(int, storage.list_names(self.spark, f"{self.path}/commits")))

    def _layout(self, before: int | None = None) -> BucketLayout:
        versions = [
            version
            for version in self._committed()
            if before is None or version < before
        ]
        if not versions:
            return {}
        metadata = storage.read_metadata(
            self.spark, f"{self.path}/commits", f"{versions[-1]:09d}"
        )
        return {int(bucket): layers for bucket, layers in metadata["layout"].items()}

    def _load(self, layers: Iterable[int]) -> DataFrame:
        schema = f"{self.schema}, _layer int, _bucket int"
        folders = set(map(self._folder, layers))
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*sorted(folders))

    def _resolve(
        self, layout: BucketLayout, matching: DataFrame | None = None
    ) -> DataFrame:
        all_layers = set(chain(*layout.values()))
        df = self._load(all_layers).filter(_build_bucket_predicate(sorted(layout)))
        snapshot_entries = [
            f"{bucket}, {layers[0]}"
            for bucket, layers in layout.items()
            if layers[0] % 2
        ]
        if snapshot_entries:
            df = df.filter(
                f"_layer >= coalesce(map({', '.join(snapshot_entries)})[_bucket], 0)"
            )
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "semi").select(
                df.columns
            )
        records = df.drop("_layer", "_bucket")
        if not self.keys or len(all_layers) <= 1:
            return records
        if self.combine:
            return self.combine(records).select(records.columns)
        recency_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_layer"))
        )
        return (
            df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .select(records.columns)
        )

    def _write(self, df: DataFrame, layer: int) -> list[int]:
        """Write a layer sorted by bucket and return the buckets it contains."""
        bucketed = df.selectExpr("*", f"{layer} AS _layer", self._bucket(layer))
        clustered = bucketed.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket"
        )
        writer = clustered.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(self._folder(layer), mode="overwrite")
        return self._buckets(self._load([layer]), layer)


def _build_bucket_predicate(buckets: Sequence[int]) -> str:
    """Build a SQL filter for ascending buckets. Parquet skips pages on ranges, but not IN lists."""
    if not buckets:
        return "false"
    gaps = sorted((buckets[i] - buckets[i - 1], i) for i in range(1, len(buckets)))
    split_indices = sorted(i for gap, i in gaps[1 - _MAX_RANGES :] if gap > 1)
    ranges = (
        f"_bucket >= {buckets[start]} AND _bucket <= {buckets[end - 1]}"
        for start, end in zip([0, *split_indices], [*split_indices, len(buckets)])
    )
    return f"({' OR '.join(ranges)}) AND _bucket IN ({', '.join(map(str, buckets))})"
