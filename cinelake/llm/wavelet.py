"""Wavelet matrix (Claude and Navarro, 2012) used to store a shard's token ids.

Ids are encoded by frequency rank, so that the upper bit planes are sparse and compress well. Each
plane stores one bit of every code, after the codes have been stably sorted by the bit of the plane
above.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from cinelake.llm.arrays import lengths_to_offsets

_BITS_PER_BLOCK = 512
# Full sequences are processed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


def _chunk_slices(size: int) -> Iterator[slice]:
    return (slice(start, start + _CHUNK_SIZE) for start in range(0, size, _CHUNK_SIZE))


class BitPlane:
    """Packed bit vector with cumulative popcounts per block, for vectorized rank and select."""

    def __init__(self, packed: bytes):
        self.packed = packed
        padded = packed + bytes(
            _BITS_PER_BLOCK // 8 - len(packed) % (_BITS_PER_BLOCK // 8)
        )
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, _BITS_PER_BLOCK // 64)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )
        self.n_ones = int(self._ones_before[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, bit_offset = np.divmod(positions, _BITS_PER_BLOCK)
        shifts = np.clip(
            np.arange(64, _BITS_PER_BLOCK + 1, 64) - bit_offset[:, None], 0, 64
        )
        words = self._blocks[block] << shifts.astype(np.uint64)
        ones = self._ones_before[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th (zero-based) occurrence of ``bit`` for each n in ``ranks``."""
        starts = np.arange(len(self._ones_before)) * _BITS_PER_BLOCK
        block_ranks = self._ones_before if bit else starts - self._ones_before
        positions = starts[np.searchsorted(block_ranks, ranks, "right") - 1]
        step = _BITS_PER_BLOCK
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions


class WaveletMatrix:
    """A sequence of ``size`` token ids that supports access, count and search without decoding."""

    def __init__(self, size: int, alphabet: np.ndarray, planes: Sequence[bytes]):
        self.size, self.alphabet = size, alphabet
        self.planes = [BitPlane(packed) for packed in planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build the matrix from a non-empty sequence of token ids."""
        n_ids = int(ids.max()) + 1
        counts = sum(
            np.bincount(ids[chunk], minlength=n_ids)
            for chunk in _chunk_slices(len(ids))
        )
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(ids.dtype)
        id_to_code = np.zeros(n_ids, np.min_scalar_type(len(alphabet) - 1))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            packed, zeros, ones = [], [], []
            for chunk in _chunk_slices(len(codes)):
                is_one = (codes[chunk] & (1 << shift)) != 0
                packed.append(np.packbits(is_one, bitorder="little").tobytes())
                zeros.append(codes[chunk].compress(~is_one))
                ones.append(codes[chunk].compress(is_one))
            planes.append(b"".join(packed))
            codes = np.concatenate(zeros + ones)
        return cls(len(ids), alphabet, planes)

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable sorts from the lowest plane up."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            packed = np.frombuffer(plane.packed, np.uint8)
            bits = np.unpackbits(packed, count=self.size, bitorder="little")
            cursors = [0, self.size - plane.n_ones]
            parent_codes = np.empty_like(codes)
            codes[cursors[1] :] |= 1 << shift
            for chunk in _chunk_slices(self.size):
                for bit, cursor in enumerate(cursors):
                    indices = np.flatnonzero(bits[chunk] == bit)
                    parent_codes[chunk][indices] = codes[cursor : cursor + len(indices)]
                    cursors[bit] += len(indices)
            codes = parent_codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits(positions)
            codes = 2 * codes + bits
            positions = self._descend(plane, bits, positions)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token id in the range ``[start, end)``."""
        first, last = self._interval(token, start, self.size if end is None else end)
        return int(last - first)

    def occurrences(self, token: int) -> Iterator[np.ndarray]:
        """Yield all positions of a token id in ascending order, in chunks of bounded size."""
        first, last = self._interval(token, 0, self.size)
        for start in range(first, last, _CHUNK_SIZE):
            positions = np.arange(start, min(start + _CHUNK_SIZE, last))
            for plane, bit in reversed(self._path(token)):
                positions = plane.select(
                    bit, positions - bit * (self.size - plane.n_ones)
                )
            yield positions

    def _descend(
        self, plane: BitPlane, bit: int | np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return plane.rank(bit, positions) + bit * (self.size - plane.n_ones)

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        code = int(np.argmax(self.alphabet == token))
        depth = len(self.planes)
        return [
            (plane, (code >> (depth - n)) & 1) for n, plane in enumerate(self.planes, 1)
        ]

    def _interval(self, token: int, start: int, end: int) -> np.ndarray:
        """Map a token's occurrences in a range to their contiguous interval below the lowest plane."""
        if token not in self.alphabet:
            return np.zeros(2, np.int64)
        bounds = np.array([start, end])
        for plane, bit in self._path(token):
            bounds = self._descend(plane, bit, bounds)
        return bounds
