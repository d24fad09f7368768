"""Stupid Backoff scoring (Brants et al., 2007) using corpus-wide n-gram counts.

Implemented as a partitioned hash join:

1. Each block of documents is exploded into n-grams, which are pre-aggregated within the block and
   hash-partitioned. A block emits each n-gram only once, regardless of its frequency.
2. Each partition sums the partial counts into its shard of the count table, and joins the blocks'
   n-grams to that table.
3. The counts are shuffled back to their blocks, where word log scores are summed per document.

A corpus has several n-grams per word, so shuffling one row per n-gram would move many times the
corpus size. Instead, the n-grams for each (block, partition) pair are packed into a single row of
compressed columns, called a *cell*. Texts are also shuffled compressed, and each task tokenizes
them one slice at a time.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cinelake.llm.arrays import (
    lengths_to_offsets,
    factorize,
    slice_by_size,
    split_text_batches,
)
from cinelake.llm.blocks import Blocks, repartition_evenly, assign_blocks
from cinelake.llm.words import Words

_SLICE_BYTES = 1 << 20
_DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
_BUNDLE_SCHEMA = "block int, n_bytes bigint, documents binary"
_CELL_SCHEMA = "part int, block int, n bigint, keys binary, counts binary"
_LOOKUP_RESULT_SCHEMA = "part int, block int, n bigint, counts binary"
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, log_score double, n_backoffs bigint, n_unseen bigint"


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``(doc_id, n_words, log_score, n_backoffs, n_unseen, perplexity)`` for every row.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of
    that n-gram's context, and multiplied by ``backoff`` for each context word dropped. An unseen
    word scores ``backoff`` times the score of a word seen once. ``log_score`` is the sum of the
    natural logarithms of the word scores.

    Counts come from ``corpus``. If it is omitted, they come from all *other* rows of ``docs``
    (leave-one-out), because a text included in its own counts would always look predictable.

    A text with no words has a log score of 0 and a null perplexity. Rows with null or duplicate IDs
    are still scored and counted. Other columns are ignored, and empty input yields empty output.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive and backoff must lie in (0, 1]")
    query_blocks = _build_bundled_blocks(docs, block_bytes)
    corpus_blocks = (
        query_blocks if corpus is None else _build_bundled_blocks(corpus, block_bytes)
    )
    join_sides = [query_blocks] if corpus is None else [query_blocks, corpus_blocks]
    model = _BackoffModel(
        order,
        backoff,
        n_parts=sum(side.n_blocks for side in join_sides),
        leave_own_out=corpus is None,
    )
    cell_dfs = (
        side.rows.groupBy("block")
        .applyInArrow(lambda rows: model.explode(rows), _CELL_SCHEMA)
        .withColumns(
            {"counted": lit(side is corpus_blocks), "asking": lit(side is query_blocks)}
        )
        for side in join_sides
    )
    partitions = repartition_evenly(
        reduce(DataFrame.union, cell_dfs), "part", model.n_parts
    ).groupBy("part")
    counts_df = partitions.applyInArrow(_count_and_join, _LOOKUP_RESULT_SCHEMA)
    scores_df = (
        query_blocks.rows.groupBy("block")
        .cogroup(
            repartition_evenly(counts_df, "block", query_blocks.n_blocks).groupBy(
                "block"
            )
        )
        .applyInArrow(lambda rows, counts: model.score(rows, counts), _SCORE_SCHEMA)
    )
    return scores_df.withColumn(
        "perplexity", expr("exp(-try_divide(log_score, n_words))")
    )


@dataclass(frozen=True)
class _BackoffModel:
    """Parameters shared by all tasks, with the per-block explode and score steps."""

    order: int
    backoff: float
    n_parts: int
    leave_own_out: bool

    def keys(self, words: Words) -> list[np.ndarray]:
        """Return n-gram keys for n from 1 to ``order``. Key 0 is reserved for the word count."""
        positions = words.places()
        return [
            np.maximum(hashes[positions >= context_length], 1)
            for context_length, hashes in enumerate(words.ngram_hashes(self.order))
        ]

    def explode(self, block: pa.Table) -> pa.Table:
        """Count a block's distinct n-grams and pack them into one cell per partition."""
        slice_keys = [
            self.keys(Words(docs["text"])) for docs in _unbundle_documents(block)
        ]
        n_words = sum(len(keys[0]) for keys in slice_keys)
        keys = np.concatenate([np.zeros(1, np.uint64), *chain(*slice_keys)])
        slice_keys.clear()
        run_starts = np.flatnonzero(_sort_and_flag_first(keys))
        keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
        counts[0] = n_words
        partition_ids = ((keys >> 32) * self.n_parts >> 32).astype(np.int32)
        offsets = np.append(
            np.flatnonzero(np.diff(partition_ids, prepend=-1)), len(keys)
        )
        cells = [slice(*bounds) for bounds in pairwise(offsets)]
        return pa.table(
            {
                "part": partition_ids[offsets[:-1]],
                "block": np.full(len(cells), block["block"][0].as_py(), np.int32),
                "n": np.diff(offsets),
                "keys": [
                    _pack(np.diff(keys[cell], prepend=np.uint64(0))) for cell in cells
                ],
                "counts": [_pack(counts[cell]) for cell in cells],
            }
        )

    def score(self, block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        """Score a block's documents, given the corpus counts of its n-grams in key order."""
        slices = [self._ngrams(docs) for docs in _unbundle_documents(block)]
        block_keys = np.concatenate(
            [np.zeros(1, np.uint64), *(keys for *_, keys in slices)]
        )
        block_keys = block_keys[_sort_and_flag_first(block_keys)]
        totals = np.concatenate(_unpack(lookup_results.sort_by("part"), "counts")).view(
            np.int64
        )
        return pa.concat_tables(
            self._score(
                ids,
                words,
                ranks,
                totals[np.append(0, np.searchsorted(block_keys, keys))],
            )
            for ids, words, ranks, keys in slices
        )

    def _ngrams(
        self, docs: pa.RecordBatch
    ) -> tuple[pa.Array, Words, list[np.ndarray], np.ndarray]:
        """Return document IDs, words, dense key ranks per order, and the sorted distinct keys."""
        words = Words(docs["text"])
        keys_by_order = self.keys(words)
        keys = np.concatenate(keys_by_order)
        ranks = np.split(
            _dense_rank(keys), lengths_to_offsets(list(map(len, keys_by_order)))[1:-1]
        )
        return docs["doc_id"], words, ranks, keys[_sort_and_flag_first(keys)]

    def _score(
        self,
        ids: pa.Array,
        words: Words,
        ranks_by_order: list[np.ndarray],
        totals: np.ndarray,
    ) -> pa.Table:
        positions = words.places()
        n_corpus_words = np.maximum(totals[0] - self.leave_own_out * words.counts, 1)
        context_counts = n_corpus_words[words.rows]
        ratios = 1 / context_counts
        matched_order = np.zeros(len(positions), np.int8)
        for n, ranks in enumerate(ranks_by_order, 1):
            has_context = positions >= n - 1
            counts = np.zeros(len(positions), np.int64)
            counts[has_context] = totals[ranks]
            if self.leave_own_out:
                doc_ngram_ids = factorize(words.rows[has_context] * len(totals) + ranks)
                counts[has_context] -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
            is_seen = (counts > 0) & (context_counts > 0)
            ratios[is_seen], matched_order[is_seen] = (
                counts[is_seen] / context_counts[is_seen],
                n,
            )
            context_counts = np.roll(counts, 1)
        backoffs = np.minimum(positions + 1, self.order) - matched_order
        return pa.table(
            {
                "doc_id": ids,
                "n_words": words.counts,
                "log_score": words.sum_per_text(
                    np.log(ratios) + backoffs * math.log(self.backoff)
                ),
                "n_backoffs": words.sum_per_text(backoffs).astype(np.int64),
                "n_unseen": words.sum_per_text(matched_order == 0).astype(np.int64),
            }
        )


def _build_bundled_blocks(docs: DataFrame, block_bytes: int) -> Blocks:
    """Partition a corpus into blocks whose rows are compressed bundles of documents."""
    blocks = assign_blocks(docs, block_bytes)
    bundles_df = blocks.rows.mapInArrow(_bundle_documents, _BUNDLE_SCHEMA)
    return blocks._replace(
        rows=repartition_evenly(bundles_df, "block", blocks.n_blocks)
    )


def _bundle_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 8 * _SLICE_BYTES):
        batch, bundles = batch.sort_by("block"), []
        docs = batch.select(_DOCUMENT_SCHEMA.names).cast(_DOCUMENT_SCHEMA)
        block_ids, starts = np.unique(batch["block"].to_numpy(), return_index=True)
        for row_indices in np.split(np.arange(len(docs)), starts[1:]):
            payload = docs.take(row_indices).serialize()
            bundles.append(
                (len(payload), pa.Codec("zstd", 3).compress(payload, asbytes=True))
            )
        sizes, compressed = map(list, zip(*bundles))
        yield pa.record_batch(
            {"block": block_ids, "n_bytes": sizes, "documents": compressed}
        )


def _unbundle_documents(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Decompress a block's bundles and yield the documents one slice at a time."""
    for row_slice in slice_by_size(block["n_bytes"].to_numpy(), _SLICE_BYTES):
        bundles = block[row_slice].to_pylist()
        payloads = (
            pa.decompress(row["documents"], row["n_bytes"], "zstd") for row in bundles
        )
        docs = pa.concat_batches(
            [pa.ipc.read_record_batch(data, _DOCUMENT_SCHEMA) for data in payloads]
        )
        yield from split_text_batches([docs], _SLICE_BYTES)


def _sort_and_flag_first(keys: np.ndarray) -> np.ndarray:
    """Sort the keys in place and return a mask of the first occurrence of each value."""
    keys.sort()
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return is_first


def _count_and_join(cells: pa.Table) -> pa.Table:
    """Aggregate one partition of the count table and look up the query-side cells' n-grams."""
    sizes = cells["n"].to_numpy()
    ranks = _dense_rank(
        np.concatenate([np.cumsum(deltas) for deltas in _unpack(cells, "keys")])
    )
    counts = np.concatenate(_unpack(cells, "counts")) * np.repeat(
        cells["counted"].to_numpy(), sizes
    )
    totals = np.bincount(ranks, counts.astype(np.float64))
    joined = [
        _pack(totals[ranks[start:end]])
        for start, end in pairwise(lengths_to_offsets(sizes))
    ]
    results = cells.select(["part", "block", "n"]).append_column(
        "counts", pa.array(joined)
    )
    return results.filter(cells["asking"])


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of each key in ascending order."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.ones(len(keys), np.int32)
    ranks[order[1:]] += np.cumsum(sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32)
    return ranks


def _pack(values: np.ndarray) -> bytes:
    """Split uint64 values into byte planes (byte stream split) and compress them with zstd."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(cells: pa.Table, column: str) -> list[np.ndarray]:
    packed = zip(cells[column].to_pylist(), cells["n"].to_pylist())
    planes = (
        np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8)
        for data, n in packed
    )
    return [cell.reshape(8, -1).T.copy().view("<u8").ravel() for cell in planes]
