"""Runs of adjacent words (word n-grams), concatenated without separators."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinelake.llm.arrays import (
    lengths_to_offsets,
    code_points,
    slice_by_size,
    concat_ranges,
    splitmix64_mix,
)
from cinelake.llm.words import Words

_CHARACTERS_PER_BATCH = 1 << 15


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and remove its non-alphanumeric characters."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{N}]+", "")


class WordRuns(NamedTuple):
    """Run ``i`` joins words ``firsts[i]`` to ``lasts[i]`` as ``characters[starts[i]:stops[i]]``."""

    characters: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the runs at ``indices`` to strings."""
        text = self.characters.astype("<u4").tobytes().decode("utf-32-le")
        return [
            text[start:stop]
            for start, stop in zip(self.starts[indices], self.stops[indices])
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit rolling hash of each run's characters, independent of word boundaries."""
        powers = np.cumprod(
            np.full(len(self.characters), 0x9E3779B97F4A7C15, np.uint64)
        )
        inverses = np.cumprod(
            np.full(len(powers), pow(int(powers[0]), -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.insert(
            np.cumsum(splitmix64_mix(self.characters.view(np.uint64)) * powers), 0, 0
        )
        return (prefix_sums[self.stops] - prefix_sums[self.starts]) * inverses[
            self.starts
        ]


def iter_word_runs(words: Words, width: int) -> Iterator[WordRuns]:
    """Yield, in batches, every run of two or more words in a text with at most ``width`` characters.

    An adjacent pair that exceeds ``width`` is truncated to a window around its word boundary, so
    every boundary is covered by at least one run.
    """
    vocab_chars, char_codes = code_points(normalize_words(words.vocabulary))
    vocab_lengths = np.bincount(char_codes, minlength=len(words.vocabulary))
    nonempty = np.flatnonzero(vocab_lengths[words.codes])
    codes = words.codes[nonempty]
    rows = words.rows[nonempty]
    source_offsets = lengths_to_offsets(vocab_lengths)[codes]
    word_lengths = vocab_lengths[codes]
    offsets = lengths_to_offsets(word_lengths)
    last_word_by_row = np.cumsum(np.bincount(rows)) - 1
    for batch in slice_by_size(word_lengths, _CHARACTERS_PER_BATCH):
        word_indices = np.arange(batch.start, batch.stop)
        last_within_width = (
            np.searchsorted(offsets, offsets[batch] + width, "right") - 2
        )
        run_counts = (
            np.minimum(
                np.maximum(last_within_width, word_indices + 1),
                last_word_by_row[rows[batch]],
            )
            - word_indices
        )
        if not run_counts.any():
            continue
        firsts = np.repeat(word_indices, run_counts)
        lasts = concat_ranges(word_indices + 1, run_counts)
        starts = offsets[firsts]
        stops = offsets[lasts + 1]
        oversized = np.flatnonzero(stops - starts > width)
        starts[oversized] = np.clip(
            offsets[lasts[oversized]] - width // 2,
            starts[oversized],
            stops[oversized] - width,
        )
        stops[oversized] = starts[oversized] + width
        begin = starts.min()
        end = stops.max()
        word_slice = slice(firsts[0], lasts.max() + 1)
        clipped_offsets = np.clip(
            offsets[word_slice.start : word_slice.stop + 1], begin, end
        )
        characters = vocab_chars[
            concat_ranges(
                source_offsets[word_slice] + clipped_offsets[:-1] - offsets[word_slice],
                np.diff(clipped_offsets),
            )
        ]
        yield WordRuns(
            characters, starts - begin, stops - begin, nonempty[firsts], nonempty[lasts]
        )
