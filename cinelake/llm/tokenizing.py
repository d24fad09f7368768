"""Tokenize texts with the ``tokenizers`` library, using a cache to encode each distinct word once.

Most tokenizers pre-tokenize text at word boundaries and encode each segment independently. This
module splits at those boundaries, so it produces the same token ids as encoding each text in one
call, at a fraction of the cost.
"""

import os
import string
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cinelake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    to_string_array,
)
from cinelake.llm.words import WordCache, cache_per_worker

TOKEN_DTYPE = np.dtype("<u4")

_BEFORE_SPACE, _BEFORE_STOP = 1, 2
# Covers every kind of split point. Used to check that splitting is safe for a given tokenizer.
_PROBE_TEXT = "Tea, café. 1,5 2.5 a.b a,b it's  (so) ...\n\n x\ny.\nz, \n 7\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with a JSON-serialized tokenizer, treating special tokens as plain text."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._opens, self._closes = _build_split_tables()
        if not self._splits_at_cuts():
            self._opens[:] = 0
        self._memo = WordCache(self._encode_segments)

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and per-text offsets, with ``end_id`` appended to each text."""
        segments, segment_offsets = self._cut(to_string_array(texts))
        dict_array = segments.dictionary_encode()
        data, byte_offsets = byte_view(
            self._memo(dict_array.dictionary).take(dict_array.indices)
        )
        offsets = byte_offsets[segment_offsets] // TOKEN_DTYPE.itemsize
        ids = np.insert(data.view(TOKEN_DTYPE), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        data, offsets = byte_view(texts)
        candidates = np.flatnonzero(data[2:] <= ord(".")) + 2
        flags = (
            self._opens[data[candidates]]
            & self._closes[data[candidates - 2], data[candidates - 1]]
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[candidates] = flags > 0
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        return to_binary_array(data, splits).view(pa.large_string()), np.searchsorted(
            splits, offsets
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        strings = segments.to_numpy(zero_copy_only=False)
        ids = [encode(segment, add_special_tokens=False).ids for segment in strings]
        flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE)
        return to_binary_array(
            flat_ids, lengths_to_offsets([len(segment) for segment in ids])
        )

    def _splits_at_cuts(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or not all(token.special for token in added_tokens):
            return False

        def pre_tokenize(text: str) -> list[str]:
            text = text if normalizer is None else normalizer.normalize_str(text)
            return [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]

        segments, _ = self._cut(to_string_array(pa.array([_PROBE_TEXT])))
        return pre_tokenize(_PROBE_TEXT) == list(
            chain.from_iterable(map(pre_tokenize, segments.to_pylist()))
        )


def _build_split_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build bitmask lookup tables of the splits allowed before a byte and after a byte pair.

    Splits are allowed between a visible character and whitespace, and between a letter or digit and
    a comma or period.
    """
    before = np.zeros(256, np.uint8)
    after = np.zeros((256, 256), np.uint8)
    before[list(b" \n")] = _BEFORE_SPACE
    before[list(b",.")] = _BEFORE_STOP
    after[:, list(string.punctuation.encode())] = _BEFORE_SPACE
    after[:, list((string.ascii_letters + string.digits).encode())] = (
        _BEFORE_SPACE | _BEFORE_STOP
    )
    for char in map(chr, range(0x80, 0x800)):
        # Skip letters that end in a combining mark once normalized, such as the dotted capital I.
        if (char + unicodedata.normalize("NFKC", char).lower()).isalpha():
            after[tuple(char.encode())] = _BEFORE_SPACE | _BEFORE_STOP
    return before, after


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer to the executors. Only the driver needs access to its file."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return cache_per_worker(spark, partial(Encoder, tokenizer_json, end_id))
