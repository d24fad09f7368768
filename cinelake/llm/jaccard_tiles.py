"""Per-tile pruning and verification of candidate pairs, run on the executors.

A tile pairs one block of a MinHash bucket with itself or with another block. Candidate pairs exist
only as bounded-size index arrays inside a task, which returns at most one row per text. A pair that
occurs in several buckets is handled in the first one, so it is verified and counted only once.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cinelake.llm.arrays import factorize, slice_by_size, concat_ranges
from cinelake.llm.minhash import (
    JoinSettings,
    compute_mismatch_limits,
    count_mismatches,
    hash_shingles,
)
from cinelake.operators.tiles import find_group_boundaries, rebatch_by_keys

TILE_KEY = ["band", "key", "low_block", "high_block"]
LINK_SCHEMA = "node bigint, n_links bigint, other bigint"

_PAIRS_PER_BATCH = 1 << 18
_WORDS_PER_BATCH = 1 << 20


def keep_promising(
    batches: Iterable[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    """Keep rows in at least one candidate pair that passes the Bayesian test.

    The input must be sorted by tile and block.
    """
    for batch in rebatch_by_keys(batches, TILE_KEY):
        has_candidate = np.zeros(len(batch), bool)
        for left, right in generate_candidate_pairs(batch, settings):
            has_candidate[left] = has_candidate[right] = True
        yield batch.filter(has_candidate)


def verify(
    batches: Iterable[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs and yield each linked text's count of linked documents per tile.

    ``other`` is the root node of the text's connected component within the tile.
    """
    for batch in rebatch_by_keys(batches, TILE_KEY):
        tile_bounds = find_group_boundaries(batch, TILE_KEY)
        copies = batch["copies"].to_numpy()
        n_links = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for left, right in generate_candidate_pairs(batch, settings):
            is_linked = np.zeros(len(left), bool)
            for (start, end), pair_bounds in zip(
                pairwise(tile_bounds), pairwise(np.searchsorted(left, tile_bounds))
            ):
                if pair_bounds[0] < pair_bounds[1]:
                    pair_slice = slice(*pair_bounds)
                    texts = batch["text"][start:end]
                    local_indices = left[pair_slice] - start, right[pair_slice] - start
                    is_linked[pair_slice] = _meets_jaccard_threshold(
                        texts, *local_indices, settings
                    )
            left, right = left[is_linked], right[is_linked]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = _union_pairs(roots, left, right)
        columns = {
            "node": batch["node"],
            "n_links": n_links,
            "other": batch["node"].take(roots),
        }
        yield pa.record_batch(columns).filter(n_links > 0)


def generate_candidate_pairs(
    tiles: pa.RecordBatch, settings: JoinSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs whose signatures pass the Bayesian test after every band.

    Pairs within the same ``clique`` are already known to be linked and are skipped.
    """

    def find_group_ends(keys: list[str]) -> np.ndarray:
        bounds = find_group_boundaries(tiles, keys)
        return np.repeat(bounds[1:], np.diff(bounds))

    bands = tiles["signature"].flatten().to_numpy().reshape(len(tiles), -1).T.copy()
    bucket_band = tiles["band"].to_numpy()
    clique = tiles["clique"].to_numpy()
    on_diagonal = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    row_indices = np.arange(len(tiles))
    mismatch_limits = compute_mismatch_limits(settings)
    first_partner = np.where(
        on_diagonal, row_indices + 1, find_group_ends([*TILE_KEY, "block"])
    )
    n_partners = find_group_ends(TILE_KEY) - first_partner
    for row_slice in slice_by_size(n_partners, _PAIRS_PER_BATCH):
        left = np.repeat(row_indices[row_slice], n_partners[row_slice])
        right = concat_ranges(first_partner[row_slice], n_partners[row_slice])
        is_candidate = clique[left] != clique[right]
        n_mismatches = np.zeros(len(left), np.uint16)
        for band, (values, limit) in enumerate(zip(bands, mismatch_limits)):
            left = left[is_candidate]
            right = right[is_candidate]
            n_mismatches = n_mismatches[is_candidate]
            band_xor = values[left] ^ values[right]
            n_mismatches += count_mismatches(band_xor)
            matches_earlier_band = (band_xor == 0) & (band < bucket_band[left])
            is_candidate = (n_mismatches <= limit) & ~matches_earlier_band
        yield left[is_candidate], right[is_candidate]


def _meets_jaccard_threshold(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, settings: JoinSettings
) -> np.ndarray:
    """Check each pair's exact Jaccard similarity against the threshold.

    Each text is encoded as a bitset over the shingles that occur in more than one text.
    """
    hashes, offsets = hash_shingles(texts, settings.shingle_words)
    packed_keys = np.sort(
        np.repeat(np.arange(len(texts)), np.diff(offsets)) << 32 | factorize(hashes)
    )
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    text_indices = packed_keys >> 32
    shingle_codes = packed_keys & 0xFFFFFFFF
    is_shared = np.bincount(shingle_codes) > 1
    shared_mask = is_shared[shingle_codes]
    bit_indices = np.cumsum(is_shared)[shingle_codes[shared_mask]]
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (text_indices[shared_mask], bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    n_shared = np.zeros(len(left), np.int64)
    set_sizes = np.bincount(text_indices)
    for pair_slice in slice_by_size(
        np.full(len(left), bitsets.shape[1]), _WORDS_PER_BATCH
    ):
        n_shared[pair_slice] = np.bitwise_count(
            bitsets[left[pair_slice]] & bitsets[right[pair_slice]]
        ).sum(axis=1)
    return settings.reached(n_shared, set_sizes[left] + set_sizes[right] - n_shared)


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets with union-find, mapping every row to the lowest index in its set."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
