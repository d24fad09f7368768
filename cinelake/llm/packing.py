"""Pack documents into training sequences using minimum bin slack packing.

Documents are hash-partitioned into pools of bounded size, which also randomizes their order. Each
task tokenizes a pool and fills one context window at a time: the longest pending piece goes first,
then a subset-sum search over the pending lengths selects the pieces that leave the least unused
space. Texts are shuffled once; token ids are never shuffled.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
)

from cinelake.llm.arrays import to_binary_array
from cinelake.llm.blocks import partition_into_blocks
from cinelake.llm.tokenizing import TOKEN_DTYPE, broadcast_encoder

PIECE_SCHEMA = (
    "doc_id bigint, row_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)

# (position in the pool's token id array, length in tokens)
Piece = tuple[int, int]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    max_slack: int = 32,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. Its
    ``ids`` are little-endian 32-bit integers, placed at ``offset`` in sequence ``sequence_id``. A
    document is split only if it exceeds the capacity, or to fill a window that would otherwise need
    more than ``max_slack`` padding tokens; only the last window of a pool can have more padding.
    The result does not depend on the partitioning or the cluster.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including rows with a
    null id; ``row_id`` distinguishes rows with the same id. Other columns are ignored. Empty input
    gives empty output.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack must not be negative")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, doc_offsets = get_encoder().encode(pool["text"])
        windows = fill_windows(
            _interleave_copies(pool["text"], doc_offsets), capacity, max_slack
        )
        position, length, window_index, offset = _layout(windows)
        row_index = np.searchsorted(doc_offsets, position, "right") - 1
        base_id = pool["block"][0].as_py() << 32
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(row_index),
                "row_id": base_id + row_index,
                "start": position - doc_offsets[row_index],
                "length": length,
                "doc_tokens": np.diff(doc_offsets)[row_index],
                "sequence_id": base_id + window_index,
                "offset": offset,
                "ids": to_binary_array(
                    token_ids, np.append(position, len(token_ids))
                ).cast(pa.binary()),
            }
        )

    return (
        partition_into_blocks(docs, pool_bytes)
        .rows.groupBy("block")
        .applyInArrow(pack_pool, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, doc_ids, offsets, ids)`` training rows.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    n_pad_tokens = expr(f"if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens)").cast(
        "int"
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), n_pad_tokens)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        concat(expr("aggregate(pieces.ids, X'', (a, b) -> a || b)"), padding).alias(
            "ids"
        ),
    )


def solve_bounded_subset_sum(
    length_counts: Iterable[tuple[int, int]], max_total: int
) -> dict[int, int]:
    """Return how many of each ``(length, count)`` to take for the largest sum <= ``max_total``.

    Bit ``s`` of ``reachable`` is set if the lengths seen so far can sum to ``s``. Backtracking
    through its earlier states recovers the counts, preferring lengths that come first in the input.
    """
    reachable = 1
    mask = (2 << max_total) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable))
        count = min(count, max_total // length)
        group_size = 1
        while count:
            # Binary splitting: groups of 1, 2, 4, ... pieces can form every count.
            group_size = min(group_size, count)
            reachable |= (reachable << group_size * length) & mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> max_total:
            break
    total = reachable.bit_length() - 1
    selected_counts = {}
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> total) & 1:
            total -= length
            selected_counts[length] = selected_counts.get(length, 0) + 1
    return selected_counts


class _PendingPieces:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self):
        self.total = 0
        self.lengths: list[int] = []
        self._positions: dict[int, list[int]] = {}

    def add(self, position: int, length: int) -> None:
        if not self._positions.setdefault(length, []):
            insort(self.lengths, length)
        self._positions[length].append(position)
        self.total += length

    def take(self, length: int) -> Piece:
        if len(self._positions[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        self.total -= length
        return self._positions[length].pop(), length

    def fitting(self, max_length: int) -> Iterator[tuple[int, int]]:
        for length in reversed(self.lengths[: bisect_right(self.lengths, max_length)]):
            yield length, len(self._positions[length])


def fill_windows(
    rounds: Iterable[Iterable[Piece]], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each window, packing the documents in ``rounds`` one round at a time.

    Pieces left over from a round, always less than a full window, carry over to the start of the
    next round's first window.
    """
    pending, carryover = _PendingPieces(), []

    def remaining_capacity(window: list[Piece]) -> int:
        return capacity - sum(length for _, length in window)

    def fill_window(window: list[Piece]) -> list[Piece]:
        remaining = remaining_capacity(window)
        for length, count in solve_bounded_subset_sum(
            pending.fitting(remaining), remaining
        ).items():
            window += [pending.take(length) for _ in range(count)]
            remaining -= length * count
        if remaining > max_slack and pending.lengths:
            position, length = pending.take(pending.lengths[-1])
            window.append((position, remaining))
            pending.add(position + remaining, length - remaining)
        return window

    for documents in rounds:
        for start, length in documents:
            for offset in range(0, length, capacity):
                pending.add(start + offset, min(capacity, length - offset))
        while pending.total >= remaining_capacity(carryover):
            yield fill_window(carryover or [pending.take(pending.lengths[-1])])
            carryover = []
        while pending.lengths:
            carryover.append(pending.take(pending.lengths[-1]))
    if carryover:
        yield carryover


def _interleave_copies(
    texts: pa.ChunkedArray, doc_offsets: np.ndarray
) -> Iterable[list[Piece]]:
    """Put the nth occurrence of each text in round n, to keep duplicates apart."""
    occurrences, rounds = Counter(), defaultdict(list)
    codes = texts.combine_chunks().dictionary_encode().indices.to_pylist()
    for code, (start, end) in zip(codes, pairwise(doc_offsets.tolist())):
        rounds[occurrences[code]].append((start, end - start))
        occurrences[code] += 1
    return rounds.values()


def _layout(windows: Iterable[list[Piece]]) -> np.ndarray:
    """Return the position, length, window index and offset of all pieces, sorted by position."""
    placements = []
    for window_index, window in enumerate(windows):
        offset = 0
        for position, length in window:
            placements.append((position, length, window_index, offset))
            offset += length
    return np.array(sorted(placements), np.int64).T
