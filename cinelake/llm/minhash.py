"""MinHash signatures of word shingles, and the Bayesian test used to compare them.

A signature has one 64-bit integer per band, which packs five 12-bit MinHash values. Two texts are
candidates if an entire band matches. Values collide by chance with probability 1/4,096, which can
only add candidates.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from cinelake.llm.arrays import lengths_to_offsets, splitmix64_mix
from cinelake.llm.words import Words

BAND_VALUES = 5

_VALUE_BITS = 12
_FIELD_LOW_BITS = sum(1 << _VALUE_BITS * field for field in range(BAND_VALUES))
_FIELD_HIGH_BITS = _FIELD_LOW_BITS << (_VALUE_BITS - 1)


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity join.

    Two texts are linked if the Jaccard similarity of their ``shingle_words``-word shingles reaches
    ``threshold``. With the defaults, a pair exactly at the threshold matches in none of the
    ``n_bands`` bands with a probability of about 3e-6. A candidate is pruned once its probability
    of reaching the threshold falls below ``tolerance``. A task holds two blocks, each with about
    ``block_bytes`` of text and at most about ``block_rows`` texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    tolerance: float = 1e-7
    block_bytes: int = 2 << 20
    block_rows: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must lie in (0, 1]")
        if (1 - self.threshold**BAND_VALUES) ** self.n_bands > 0.01:
            raise ValueError(
                "this threshold needs more bands; over 1% of links could be missed"
            )

    def reached(self, intersection_size, union_size):
        """Return whether the similarity meets the threshold, allowing for rounding in ties."""
        return intersection_size >= union_size * (self.threshold * (1 - 1e-12))


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles, including duplicates, and each text's offsets.

    A text with fewer than ``n_words`` words, including an empty one, produces a single shingle.
    """
    words = Words(texts)
    *_, ngram_hashes = words.ngram_hashes(n_words)
    is_complete = words.places() >= np.minimum(words.counts, n_words)[words.rows] - 1
    shingle_counts = np.maximum(words.counts - n_words + 1, 1)
    shingle_hashes = np.zeros(shingle_counts.sum(), np.uint64)
    shingle_hashes[np.repeat(words.counts > 0, shingle_counts)] = ngram_hashes[
        is_complete
    ]
    return shingle_hashes, lengths_to_offsets(shingle_counts)


def compute_signatures(texts: pa.Array, settings: JoinSettings) -> np.ndarray:
    """Compute MinHash signatures, with one row per text and one column per band."""
    hashes, offsets = hash_shingles(texts, settings.shingle_words)
    hashes_32 = (splitmix64_mix(hashes) >> 32).astype(np.uint32) | 1
    seeds = np.arange(1, settings.n_bands * BAND_VALUES + 1, dtype=np.uint64)
    min_hashes = [
        np.minimum.reduceat(hashes_32 * multiplier, offsets[:-1])
        for multiplier in splitmix64_mix(seeds).astype(np.uint32) | 1
    ]
    values = (
        splitmix64_mix(np.array(min_hashes, np.uint64)) >> (64 - _VALUE_BITS)
    ).astype(np.int64)
    fields = values.T.reshape(len(texts), settings.n_bands, BAND_VALUES)
    return (fields << _VALUE_BITS * np.arange(BAND_VALUES)).sum(axis=2)


def count_mismatches(band_xor: np.ndarray) -> np.ndarray:
    """Count the MinHash values that differ in a band, given the XOR of two signatures' bands."""
    low_bits_mask = _FIELD_HIGH_BITS - _FIELD_LOW_BITS
    return np.bitwise_count(
        (((band_xor & low_bits_mask) + low_bits_mask) | band_xor) & _FIELD_HIGH_BITS
    )


def posterior(n_values: int, threshold: float) -> list[float]:
    """Return P(similarity >= ``threshold``) for each number of matches among ``n_values``.

    With a uniform prior and ``m`` matches out of ``n``, the similarity is Beta(m + 1, n - m + 1)
    distributed (Satuluri and Parthasarathy, 2012). Its upper tail equals the CDF of
    Binomial(n + 1, threshold) at ``m``.
    """
    n = n_values + 1
    pmf = (
        math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m) for m in range(n)
    )
    return list(accumulate(pmf))


def compute_mismatch_limits(settings: JoinSettings) -> list[int]:
    """Return, per band, the maximum cumulative mismatches that keep the posterior >= tolerance."""
    bands = range(1, settings.n_bands + 1)
    posteriors = (posterior(BAND_VALUES * band, settings.threshold) for band in bands)
    return [
        sum(prob >= settings.tolerance for prob in probs[:-1]) for probs in posteriors
    ]
