"""Bulk lookup of user-movie pairs in a factor model, without shuffling a vector per pair.

The pairs are shuffled once, partitioned by user block. Model rows are shuffled in packed form: each
user row goes to its own block, and each movie row goes once to every block that references it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from cinelake.operators.packed import pack, unpack
from cinelake.operators.rating_blocks import OPPOSITE_SIDE, Shards

_PACKED_SCHEMA = "_block int, _side string, _rows binary"
# Approximate maximum number of factor values per packed row.
_VALUES_PER_PACKED_ROW = 1 << 16


@dataclass(frozen=True)
class BlockLookup:
    """Looks up pairs in ``n_blocks`` tasks, sharding a hot user's pairs across several of them."""

    shards: Shards
    n_blocks: int

    def parts(self, pairs: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
        """Add ``user_bias``, ``movie_bias`` and ``affinity``, which are null for unknown ids."""
        blocked_pairs = self.shards.assign(pairs, "user").select(
            *pairs.columns, self._block_of("user_id", "user_shard").alias("_block")
        )
        user_rows = self._packed("user", self.shards.copies(users, "user"), "shard")
        model_rows = user_rows.union(self._wanted_movies(blocked_pairs, movies))
        new_cols = dict.fromkeys(
            ("user_bias", "movie_bias", "affinity"), expr("double(NULL)")
        )
        return (
            blocked_pairs.unionByName(model_rows, allowMissingColumns=True)
            .repartitionById(self.n_blocks, "_block")
            .sortWithinPartitions(isnull("_side"))
            .mapInArrow(_lookup_pairs, pairs.withColumns(new_cols).schema)
        )

    def _wanted_movies(self, blocked_pairs: DataFrame, movies: DataFrame) -> DataFrame:
        requests = blocked_pairs.select("movie_id", "_block").distinct()
        requests = requests.withColumn("home", self._block_of("movie_id"))
        packed = self._packed("movie", movies).withColumnRenamed("_block", "home")
        requests, packed = (
            df.repartitionById(self.n_blocks, "home").groupBy("home")
            for df in (requests, packed)
        )
        return requests.cogroup(packed).applyInArrow(_route_movie_rows, _PACKED_SCHEMA)

    def _packed(self, side: str, df: DataFrame, shard: str = "0") -> DataFrame:
        rows = df.select(
            "id", "bias", "features", self._block_of("id", shard).alias("_block")
        )
        return rows.mapInArrow(partial(_pack_batches, side), _PACKED_SCHEMA)

    def _block_of(self, key: str, shard: str = "0") -> Column:
        base_block = f"pmod(xxhash64(bigint({key})), {self.n_blocks})"
        return expr(f"int(({base_block} + {shard}) % {self.n_blocks})")


class _ModelRows(NamedTuple):
    ids: np.ndarray
    biases: np.ndarray
    features: np.ndarray

    @staticmethod
    def unpacked(payloads: list[bytes]) -> "_ModelRows":
        """Deserialize packed payloads into model rows sorted by id."""
        if not payloads:
            return _ModelRows(
                np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0), np.float32)
            )
        ids, biases, features = map(np.concatenate, zip(*map(unpack, payloads)))
        order = np.argsort(ids)
        return _ModelRows(ids[order], biases[order], features[order])

    def find(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Binary search the sorted ids for ``keys``, returning a match mask and row indices."""
        key_values = keys.fill_null(0).to_numpy()
        indices = np.searchsorted(self.ids, key_values)
        found = np.asarray(keys.is_valid()) & (indices < len(self.ids))
        found[found] = self.ids[indices[found]] == key_values[found]
        return found, indices

    def addressed(self, side: str, indices: np.ndarray, blocks: np.ndarray) -> pa.Table:
        """Pack the rows at ``indices`` into payloads grouped by destination block."""
        order = np.lexsort([indices, blocks])
        indices, blocks = indices[order], blocks[order]
        chunk_size = 1 + _VALUES_PER_PACKED_ROW // max(1, self.features.shape[1])
        block_boundaries = np.flatnonzero(np.diff(blocks)) + 1
        starts = np.union1d(block_boundaries, np.arange(0, len(indices), chunk_size))
        payloads = [
            pack(*(column[indices[start:stop]] for column in self))
            for start, stop in pairwise([*starts, len(indices)])
        ]
        columns = [
            blocks[starts],
            pa.repeat(side, len(starts)),
            pa.array(payloads, pa.binary()),
        ]
        return pa.table(columns, ["_block", "_side", "_rows"])


def _pack_batches(
    side: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
        rows = _ModelRows(batch["id"].to_numpy(), batch["bias"].to_numpy(), features)
        blocks = batch["_block"].to_numpy()
        yield from rows.addressed(side, np.arange(len(batch)), blocks).to_batches()


def _route_movie_rows(wanted: pa.Table, held: pa.Table) -> pa.Table:
    movies = _ModelRows.unpacked(held["_rows"].to_pylist())
    found, indices = movies.find(wanted["movie_id"].combine_chunks())
    return movies.addressed("movie", indices[found], wanted["_block"].to_numpy()[found])


def _lookup_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer a block's packed model rows, which must come first, then stream its pairs by batch."""
    packed = {side: [] for side in OPPOSITE_SIDE}
    lookups = None
    for batch in batches:
        n_packed = len(batch) - batch["_side"].null_count
        for row in batch[:n_packed].to_pylist():
            packed[row["_side"]].append(row["_rows"])
        if n_packed < len(batch):
            lookups = lookups or [
                _ModelRows.unpacked(packed.pop(side)) for side in OPPOSITE_SIDE
            ]
            yield _append_model_columns(
                batch[n_packed:].drop_columns(["_block", "_side", "_rows"]), *lookups
            )


def _append_model_columns(
    pairs: pa.RecordBatch, users: _ModelRows, movies: _ModelRows
) -> pa.RecordBatch:
    both_found = np.ones(len(pairs), bool)
    indices = {}
    for side, rows in zip(OPPOSITE_SIDE, (users, movies)):
        found, indices[side] = rows.find(pairs[f"{side}_id"])
        biases = np.zeros(len(pairs))
        biases[found] = rows.biases[indices[side][found]]
        pairs = pairs.append_column(f"{side}_bias", pa.array(biases, mask=~found))
        both_found &= found
    user_factors = users.features[indices["user"][both_found]].astype(np.float64)
    movie_factors = movies.features[indices["movie"][both_found]]
    affinities = np.zeros(len(pairs))
    # Sum one factor at a time so floating-point rounding exactly matches the SQL dot product.
    affinities[both_found] = sum(u * m for u, m in zip(user_factors.T, movie_factors.T))
    return pairs.append_column("affinity", pa.array(affinities, mask=~both_found))
