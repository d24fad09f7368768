"""A support vector machine with the gap-weighted subsequence kernel (Lodhi et al., 2002).

The kernel measures similarity by shared character subsequences. Each occurrence has the weight
``decay ** n_skipped``, so inserted characters weaken a match without breaking it.
The kernel is approximated using Nyström landmarks (Williams and Seeger, 2001).
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cinelake.llm.arrays import (
    lengths_to_offsets,
    code_points,
    slice_by_size,
    concat_ranges,
    splitmix64_mix,
)

_CHARACTERS_PER_BATCH = 1 << 17
_PRODUCTS_PER_BATCH = 1 << 20
_MAX_DENSE_SLOTS = 1 << 21
# Fixed-point scale. Integer prefix sums keep a span's margin independent of the preceding text.
_UNIT = 2.0**-32


@dataclass(frozen=True)
class SubsequenceKernel:
    """Gap-weighted subsequence kernel.

    Occurrences that skip more than ``max_skipped`` characters are ignored to keep the cost linear.
    """

    lengths: tuple[int, ...] = (4, 5)
    decay: float = 0.8
    max_skipped: int = 2

    def occurrences(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield ``(rows, subsequence hashes, weight)`` for the occurrences of each gap pattern."""
        chars, rows = code_points(texts)
        n_remaining = np.cumsum(np.bincount(rows))[rows] - np.arange(len(rows)) - 1
        hashes = [
            splitmix64_mix((chars + (n << 32)).view(np.uint64))
            for n in range(max(self.lengths))
        ]
        for length, n_skipped in product(self.lengths, range(self.max_skipped + 1)):
            last = length + n_skipped - 1
            starts = np.flatnonzero(n_remaining >= last)
            row_ids = rows[starts]
            outer_hash = hashes[0][starts] + hashes[length - 1][last:][starts]
            for offsets in combinations(range(1, last), length - 2):
                inner_hash = sum(
                    hashes[n][offset:][starts] for n, offset in enumerate(offsets, 1)
                )
                yield row_ids, outer_hash + inner_hash, self.decay**n_skipped

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as ``(rows, subsequence hashes, weights)``, sorted by hash."""
        table = pa.concat_tables(
            pa.table(
                {"row": rows, "key": keys, "weight": np.full(len(rows), float(weight))}
            )
            for rows, keys, weight in self.occurrences(texts)
        )
        summed = table.group_by(["key", "row"], use_threads=False).aggregate(
            [("weight", "sum")]
        )
        ordered = summed.sort_by("key")
        return tuple(ordered[name].to_numpy() for name in ("row", "key", "weight_sum"))

    def gram(self, texts: pa.Array, other_texts: pa.Array) -> np.ndarray:
        """Compute the Gram matrix between ``texts`` and ``other_texts``."""
        rows, keys, weights = self.features(texts)
        other_rows, other_keys, other_weights = self.features(other_texts)
        starts = np.searchsorted(other_keys, keys)
        n_matches = np.searchsorted(other_keys, keys, "right") - starts
        gram = np.zeros(len(texts) * len(other_texts))
        for batch in slice_by_size(n_matches, _PRODUCTS_PER_BATCH):
            matches = concat_ranges(starts[batch], n_matches[batch])
            cells = (
                np.repeat(rows[batch] * len(other_texts), n_matches[batch])
                + other_rows[matches]
            )
            np.add.at(
                gram,
                cells,
                np.repeat(weights[batch], n_matches[batch]) * other_weights[matches],
            )
        return gram.reshape(len(texts), len(other_texts))


class KernelSVM:
    """SVM with the decision function ``bias + sum(coefficient * kernel(text, landmark))``.

    The sum is linear in the landmark features, so they are merged into one weight per subsequence.
    This makes the scoring cost independent of the number of landmarks.
    """

    def __init__(
        self,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        coefficients: np.ndarray,
        bias: float,
    ):
        self.kernel, self.landmarks = kernel, landmarks
        self.coefficients, self.bias = coefficients, bias
        rows, keys, weights = kernel.features(landmarks)
        self._keys, indices = np.unique(keys, return_inverse=True)
        # Append a zero weight for index -1, which marks subsequences not found in any landmark.
        self._weights = np.append(
            np.bincount(indices, weights * coefficients[rows]), 0.0
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Compute the margin of each text."""
        margins = np.full(len(texts), self.bias)
        key_index = pd.Index(self._keys)
        for batch in slice_by_size(
            pc.utf8_length(texts).to_numpy(), _CHARACTERS_PER_BATCH
        ):
            for rows, keys, weight in self.kernel.occurrences(texts[batch]):
                indices = key_index.get_indexer(keys)
                sums = np.bincount(
                    rows, self._weights[indices], batch.stop - batch.start
                )
                margins[batch] += weight * sums
        return margins

    def span_margins(
        self, chars: np.ndarray, starts: np.ndarray, stops: np.ndarray, marks: str
    ) -> np.ndarray:
        """Compute :meth:`margins` for each span ``chars[start:stop]``.

        Each span is wrapped in the start and end markers given by ``marks``. Overlapping spans
        share prefix sums, so their subsequences are looked up only once.
        """
        (forward, backward), size = self._tries, len(chars)
        max_offset = max(self.kernel.lengths) + self.kernel.max_skipped - 1
        codes = np.append(forward.letters(chars), np.zeros(max_offset, np.int64))
        start_marker, end_marker = forward.letters(np.array([*map(ord, marks)]))[
            :, None
        ]
        left, right = (
            np.flatnonzero(np.bincount(bounds) > 0) for bounds in (starts, stops)
        )
        offsets = np.arange(max_offset)[:, None]

        start_sums = np.zeros(size, np.int64)
        end_sums = np.zeros(size + max_offset, np.int64)
        for last, weights in forward.walk(
            [codes[n : n + size] for n in range(max_offset + 1)]
        ).items():
            start_sums += weights
            end_sums[last : last + size] += weights
        start_sums = lengths_to_offsets(start_sums)
        end_sums = lengths_to_offsets(end_sums)
        start_sums[left] -= sum(
            forward.walk([start_marker, *codes[left + offsets]]).values()
        )
        end_sums[right] += sum(
            backward.walk([end_marker, *codes[right - 1 - offsets]]).values()
        )
        sums = end_sums[stops] - start_sums[starts]

        # A subsequence can cross both boundaries of a short span, so sum those spans separately.
        short_spans = np.flatnonzero(stops - starts < max_offset)
        for length in range(max_offset):
            spans = short_spans[stops[short_spans] - starts[short_spans] == length]
            columns = [
                start_marker,
                *codes[starts[spans] + offsets[:length]],
                end_marker,
            ]
            sums[spans] = sum(
                sum(forward.walk(columns[n:]).values()) for n in range(length + 1)
            )
        return self.bias + _UNIT * sums

    @cached_property
    def _tries(self) -> tuple["_Trie", "_Trie"]:
        orientations = self.landmarks, pc.utf8_reverse(self.landmarks)
        return tuple(
            _Trie(self.kernel, texts, self.coefficients) for texts in orientations
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_tries"}


class _Trie:
    """Trie of weighted landmark subsequences, so that shared prefixes are traversed only once.

    Code 0 is reserved for characters, and node 0 for prefixes, that occur in no landmark.
    """

    def __init__(
        self, kernel: SubsequenceKernel, landmarks: pa.Array, coefficients: np.ndarray
    ):
        chars, rows = code_points(landmarks)
        alphabet = np.unique(chars)
        ends = np.cumsum(np.bincount(rows))[rows]
        self.letters = _build_lookup(
            alphabet, np.arange(len(alphabet)) + 1, sys.maxunicode + 1
        )
        self._kernel = kernel
        self._children = []
        self._weights = []
        codes = self.letters(chars)
        n_codes = len(alphabet) + 1
        positions, n_slots = np.arange(len(rows)), n_codes
        nodes = n_skipped = np.zeros(len(rows), np.int64)
        for _ in range(max(kernel.lengths)):
            edges, edge_ids = np.unique(nodes + codes[positions], return_inverse=True)
            children = (np.arange(len(edges)) + 1) * n_codes
            weights = np.bincount(
                edge_ids, coefficients[rows[positions]] * kernel.decay**n_skipped
            )
            self._children.append(_build_lookup(edges, children, n_slots))
            self._weights.append(_build_lookup(edges, weights / _UNIT, n_slots))
            n_next = np.minimum(
                kernel.max_skipped - n_skipped + 1, ends[positions] - positions - 1
            )
            positions = concat_ranges(positions + 1, n_next)
            n_skipped = concat_ranges(n_skipped, n_next)
            nodes = np.repeat(children[edge_ids], n_next)
            n_slots = (len(edges) + 1) * n_codes

    def walk(self, columns: list[np.ndarray]) -> dict[int, np.ndarray]:
        """Sum the margin contributions of subsequences starting in column 0, by end column."""
        kernel = self._kernel
        sums = {}
        stack = [(0, 0, 0)]
        while stack:
            nodes, depth, pos = stack.pop()
            edges = nodes + columns[pos]
            if depth + 1 in kernel.lengths:
                weights = self._weights[depth](edges)
                weights *= kernel.decay ** (pos - depth)
                weights += sums.get(pos, 0)
                sums[pos] = weights
            if depth + 1 < max(kernel.lengths):
                nodes = self._children[depth](edges)
                stop = min(depth + kernel.max_skipped + 2, len(columns))
                stack += [
                    (nodes, depth + 1, next_pos) for next_pos in range(pos + 1, stop)
                ]
        return {pos: weights.astype(np.int64) for pos, weights in sums.items()}


def _build_lookup(
    keys: np.ndarray, values: np.ndarray, size: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup function for keys below ``size`` that returns 0 for missing keys.

    Large key ranges use a hash index instead of a dense array.
    """
    if size > _MAX_DENSE_SLOTS:
        key_index, values = pd.Index(keys), np.append(values, 0)
        return lambda query_keys: values[key_index.get_indexer(query_keys)]
    dense = np.zeros(size, values.dtype)
    dense[keys] = values
    return partial(dense.take, mode="clip")


def fit_kernel_svm(
    kernel: SubsequenceKernel,
    texts: pa.Array,
    signs: np.ndarray,
    costs: np.ndarray,
    landmarks: pa.Array,
) -> KernelSVM:
    """Fit an SVM to texts labelled -1 or 1, weighting each squared hinge loss by ``costs``."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
    is_significant = eigenvalues > 1e-8 * eigenvalues.max()
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = np.column_stack(
        [kernel.gram(texts, landmarks) @ whitening, np.ones(len(texts))]
    )
    solution = _fit_linear_svm(features * signs[:, None], costs)
    return KernelSVM(kernel, landmarks, whitening @ solution[:-1], float(solution[-1]))


def _fit_linear_svm(
    signed_x: np.ndarray, costs: np.ndarray, max_steps: int = 50
) -> np.ndarray:
    """Minimize the regularized squared hinge loss by Newton steps (Keerthi and DeCoste, 2005)."""

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ np.maximum(1 - signed_x @ weights, 0) ** 2

    weights = np.zeros(signed_x.shape[1])
    for _ in range(max_steps):
        is_support = signed_x @ weights < 1
        weighted_x = signed_x[is_support].T * costs[is_support]
        hessian = weighted_x @ signed_x[is_support] + np.eye(len(weights))
        step = np.linalg.solve(hessian, weighted_x.sum(axis=1)) - weights
        candidate = min(
            (weights + step / 2**n_halvings for n_halvings in range(6)), key=loss
        )
        if loss(candidate) > loss(weights) * (1 - 1e-4):
            break
        weights = candidate
    return weights
