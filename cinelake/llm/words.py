"""Dictionary-encoded tokenization of text batches, with caching of per-word computations."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from cinelake.llm.arrays import lengths_to_offsets, splitmix64_mix, to_string_array


class Words:
    """The whitespace-delimited words of a batch of texts, flattened and dictionary-encoded.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``. Text ``t`` has
    ``counts[t]`` words, starting at offset ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        trimmed = pc.ascii_trim_whitespace(to_string_array(texts))
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokens.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.counts = (
            pc.list_value_length(tokens).fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds = lengths_to_offsets(self.counts)
        self.rows = np.repeat(np.arange(len(tokens)), self.counts)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.codes)) - self.bounds[self.rows]

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.rows, values, len(self.counts)).astype(np.float64)

    def ngram_hashes(self, max_n: int) -> Iterator[np.ndarray]:
        """Yield 64-bit hashes of the n-grams ending at each word, for n from 1 to ``max_n``.

        N-grams are truncated at the start of a text, so they never span two texts.
        """
        vocab = self.vocabulary.to_numpy(zero_copy_only=False)
        hashes = unigram_hashes = pd.util.hash_array(vocab, categorize=False)[
            self.codes
        ]
        yield hashes
        for _ in range(1, max_n):
            prefix_hashes = np.roll(hashes, 1)
            prefix_hashes[self.bounds[:-1][self.counts > 0]] = 0
            hashes = splitmix64_mix(prefix_hashes) + unigram_hashes
            yield hashes


class WordCache:
    """Memoizes an expensive function of distinct words, caching up to ``max_words`` results."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_words: int = 1 << 20
    ):
        self._compute = compute
        self._max_words = max_words
        self._words = pa.array([], pa.large_string())
        self._results = compute(self._words)

    def __call__(self, words: pa.LargeStringArray) -> pa.Array:
        if len(self._words) > self._max_words:
            # Evict the newest entries, since the earliest words tend to be the most frequent.
            half = self._max_words // 2
            self._words, self._results = self._words[:half], self._results[:half]
        hits = pc.index_in(self._words, value_set=words)
        cache_idx = np.full(len(words), -1)
        cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._results.take(cache_idx)


def cache_per_worker(spark: SparkSession, factory: Callable) -> Callable:
    """Return a getter for use in tasks that lazily calls ``factory()`` once per Python worker.

    A worker retains a broadcast variable while its tasks use it, so a cache stored there stays warm
    across tasks and is freed with the stage. Results never depend on the cache.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create():
        if "built" not in broadcast.value:
            broadcast.value["built"] = pickle.loads(broadcast.value["recipe"])()
        return broadcast.value["built"]

    return get_or_create
