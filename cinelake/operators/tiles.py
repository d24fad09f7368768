"""Pairwise row scoring in tiles of bounded size.

A search assigns each *probe* (query row) to the few *cells* (buckets) whose *members* (candidate
rows) might be among its best matches. Spark splits large cells into tiles and distributes them
across the cluster. A NumPy kernel scores each tile and returns only the top matches, so candidate
pairs are never materialized as rows or shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cinelake.session import spread
from cinelake.sources.storage import with_join_hint, materialize

# Approximate upper bound on both the number of probes and the number of members per tile.
TILE_SIZE = 1024
# Results of small tiles are buffered into one output batch, up to about this many rows or tiles.
_BATCH_ROWS, _BATCH_TILES = 10_000, 64

Kernel = Callable[[pa.RecordBatch], Sequence[np.ndarray]]
PairKernel = Callable[[pa.RecordBatch, pa.RecordBatch], Sequence[np.ndarray]]


def assign_tiles(
    probes: DataFrame, members: DataFrame, tile_size: int = TILE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Add a ``piece`` tile id so that each probe-member pair in a cell shares exactly one tile.

    Both inputs need a bigint ``cell`` and a ``key`` that is unique within the cell. Cells present
    in only one input are dropped.
    """
    cell_rows = probes.selectExpr("cell", "true AS probing").union(
        members.selectExpr("cell", "false")
    )
    grid_sizes = materialize(
        cell_rows.groupBy("cell")
        .agg(
            expr(f"ceil(count_if(probing) / {tile_size}) AS grid_rows"),
            expr(f"ceil(count_if(NOT probing) / {tile_size}) AS grid_columns"),
        )
        .filter("grid_rows > 0 AND grid_columns > 0")
    )

    def add_tile_ids(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return (
            df.join(with_join_hint(grid_sizes), "cell")
            .selectExpr(
                "*",
                f"pmod(xxhash64(key), grid_{hash_axis}s) AS grid_{hash_axis}",
                f"explode(sequence(0, grid_{replicate_axis}s - 1)) AS grid_{replicate_axis}",
            )
            .selectExpr(*df.columns, "grid_row * grid_columns + grid_column AS piece")
        )

    return add_tile_ids(probes, "row", "column"), add_tile_ids(members, "column", "row")


def map_tiles(
    rows: DataFrame,
    kernel: Kernel,
    schema: str,
    order: Sequence[str] = (),
    min_tasks: int = 1,
) -> DataFrame:
    """Apply ``kernel`` to each ``(cell, piece)`` group; it must return one array per output column.

    Works like ``applyInArrow`` but avoids its per-group overhead, which would dominate with small
    tiles.
    """
    column_names = [column.split()[0] for column in schema.split(",")]

    def to_record_batch(results: list[Sequence[np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(chunks) for chunks in zip(*results)], column_names
        )

    def score_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for result in map(kernel, _iter_tiles(batches)):
            buffer.append(result)
            n_rows += len(result[0])
            if n_rows >= _BATCH_ROWS or len(buffer) == _BATCH_TILES:
                yield to_record_batch(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return (
        spread(rows, min_tasks, "cell", "piece")
        .sortWithinPartitions("cell", "piece", *order)
        .mapInArrow(score_tiles, schema)
    )


def match_in_tiles(
    probes: DataFrame,
    members: DataFrame,
    kernel: PairKernel,
    schema: str,
    min_tasks: int = 1,
) -> DataFrame:
    """Run ``kernel(probes, members)`` on each tile from :func:`assign_tiles`, sorted by ``key``."""

    def apply_pair_kernel(tile: pa.RecordBatch) -> Sequence[np.ndarray]:
        n_members = tile["probing"].false_count
        return kernel(tile.slice(n_members), tile.slice(0, n_members))

    rows = probes.selectExpr("*", "true AS probing").unionByName(
        members.selectExpr("*", "false AS probing"), allowMissingColumns=True
    )
    return map_tiles(
        rows, apply_pair_kernel, schema, order=["probing", "key"], min_tasks=min_tasks
    )


def select_top_k_per_row(
    scores: np.ndarray, mask: np.ndarray, k: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indexes of each row's top ``k`` scores where ``mask`` is true.

    Ties are broken by the lowest column index.
    """
    if k is not None and (rows_over_k := np.flatnonzero(mask.sum(axis=1) > k)).size:
        masked_scores = np.where(mask[rows_over_k], scores[rows_over_k], -np.inf)
        kth_score = np.partition(masked_scores, -k, axis=1)[:, -k, None]
        above = masked_scores > kth_score
        tied = masked_scores == kth_score
        n_remaining = k - above.sum(axis=1, keepdims=True)
        mask = mask.copy()
        mask[rows_over_k] = above | (
            tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
        )
    return np.nonzero(mask)


def search_sorted(
    values: np.ndarray, sorted_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index in a sorted, non-empty array, and a mask of the values found."""
    indexes = np.searchsorted(sorted_array[:-1], values)
    return indexes, sorted_array[indexes] == values


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range ids and the indexes each range covers."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + lengths - lengths.cumsum())[range_ids],
    )


def flatten_list_column(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the row index of each value."""
    lengths = np.diff(lists.offsets.to_numpy())
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def list_column_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    return (
        lists.flatten()
        .to_numpy()
        .reshape(len(lists), -1)
        .astype(np.float64, copy=False)
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column; the inverse of :func:`list_column_to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_group_boundaries(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the boundary offsets of groups of consecutive rows with equal integer ``keys``."""
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate(([0], np.flatnonzero(key_changed) + 1, [len(batch)]))


def rebatch_by_keys(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted record batches so that no key group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = find_group_boundaries(batch, keys)[-2]
        if last_group_start or (
            pending and any(pending[0][key][0] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_keys(batches, ["cell", "piece"]):
        for start, stop in pairwise(find_group_boundaries(batch, ["cell", "piece"])):
            yield batch.slice(start, stop - start)
