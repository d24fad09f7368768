"""A block-partitioned user-movie matrix for iterative jobs over the ratings.

Users and movies are hash-partitioned into blocks, and the ratings are serialized once by user block
and once by movie block. Iterations do not shuffle the ratings. Only the opposite side's vectors are
shuffled, once per block that needs them rather than once per rating. All data is exchanged as
*messages*: named, serialized arrays addressed to a block.

A movie with many pairs in one user block can be pre-aggregated there, making it a *guest* of that
*host* block. Those pairs are left out of the movie's own block, which receives one partial sum from
the host instead of a vector per user.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cinelake.operators.packed import pack, unpack
from cinelake.operators.tiles import matrix_to_list_column, find_group_boundaries
from cinelake.session import run_in_parallel
from cinelake.sources.storage import materialize, pin, release

OPPOSITE_SIDE = {"user": "movie", "movie": "user"}

_MESSAGE_SCHEMA = (
    "side string, block bigint, name string, source bigint, offset bigint, data binary"
)
_MESSAGE_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
}
_MAX_ROW_BYTES = 1 << 18
_N_HASH_BUCKETS = 4096
# Approximate entries per slice. Slicing lets a task avoid deserializing a whole block at once.
_SLICE_ENTRIES = 1 << 22
# Approximate number of ratings to buffer before packing them for the shuffle by cell.
_BUNDLED_RATINGS = 1 << 20
_RATING_COLUMNS = ("user_id", "movie_id", "user_shard", "movie_shard", "rating")
_PACKED_RATINGS_SCHEMA = ", ".join(
    ["cell int", *(f"{name} binary" for name in _RATING_COLUMNS)]
)


@dataclass(frozen=True)
class Shards:
    """Key salting for skewed ids, which have too many ratings for one block.

    ``busy`` maps each side that has skewed ids to an ``(id, n_shards)`` table. Shards of a skewed
    id are numbered from 1; every other id has only shard 0. There is at most one skewed id per
    ``shard_size`` ratings, so the tables are small enough to broadcast.
    """

    busy: dict[str, DataFrame]

    @staticmethod
    def of(ratings: DataFrame, shard_size: int) -> "Shards":
        """Find ids with over ``shard_size`` ratings, counting only ids in large hash buckets."""

        def find_skewed_ids(side: str) -> DataFrame | None:
            ids = ratings.selectExpr(f"{side}_id AS id")
            bucket = expr(f"pmod(xxhash64(id), {_N_HASH_BUCKETS})")
            large_buckets = (
                ids.groupBy(bucket).count().filter(f"count > {shard_size}").collect()
            )
            if not large_buckets:
                return None
            id_counts = (
                ids.filter(bucket.isin([row[0] for row in large_buckets]))
                .groupBy("id")
                .count()
            )
            shard_counts = id_counts.selectExpr(
                "id", f"ceil(count / {shard_size}) AS n_shards"
            )
            shard_counts = materialize(shard_counts.filter("n_shards > 1"))
            if shard_counts.isEmpty():
                release(shard_counts)
                return None
            return shard_counts

        results = run_in_parallel(
            ratings.sparkSession,
            *(partial(find_skewed_ids, side) for side in OPPOSITE_SIDE),
        )
        return Shards(
            {side: ids for side, ids in zip(OPPOSITE_SIDE, results) if ids is not None}
        )

    def release(self) -> None:
        """Release the materialized tables of skewed ids."""
        release(*self.busy.values())

    def assign(self, ratings: DataFrame, side: str) -> DataFrame:
        """Add ``user_shard`` or ``movie_shard``, a deterministic salt for each user-movie pair."""
        shard = expr(
            f"int(coalesce(1 + pmod(xxhash64({OPPOSITE_SIDE[side]}_id), n_shards), 0))"
        )
        with_shard_counts = self._counted(ratings, side, f"{side}_id")
        return with_shard_counts.withColumn(f"{side}_shard", shard).drop("n_shards")

    def copies(self, df: DataFrame, side: str) -> DataFrame:
        """Replicate each row once per ``shard`` of its ``id``."""
        shards = expr("explode(coalesce(sequence(1, int(n_shards)), array(0)))")
        return (
            self._counted(df, side, "id").withColumn("shard", shards).drop("n_shards")
        )

    def _counted(self, rows: DataFrame, side: str, key: str) -> DataFrame:
        if side not in self.busy:
            return rows.selectExpr("*", "bigint(NULL) AS n_shards")
        return rows.join(broadcast(self.busy[side].toDF(key, "n_shards")), key, "left")


class BlockMessage(NamedTuple):
    """Serialized arrays sent from block ``source`` to ``block`` on the given ``side``."""

    side: str
    block: int
    name: str
    source: int
    data: bytes


class BlockEntries(NamedTuple):
    """A block's sparse entries, grouped by member. ``columns`` index :meth:`RatingBlock.other`."""

    degrees: np.ndarray
    columns: np.ndarray
    means: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class BlockSlice:
    """The entries for a subset of a block's ``members``, with both sides' vectors by name."""

    members: np.ndarray
    entries: BlockEntries
    own: Callable[[str], np.ndarray]
    other: Callable[[str], np.ndarray]

    @cached_property
    def starts(self) -> np.ndarray:
        """The offset of each member's first entry."""
        return self.entries.degrees.cumsum() - self.entries.degrees

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by member."""
        return np.add.reduceat(values, self.starts, dtype=np.float64)


class RatingBlock:
    """A task-local view of a block. Its *members* are ``(id, shard)`` pairs."""

    def __init__(self, *message_tables: pa.Table):
        self._parcels, self._opened = message_tables, {}
        self.side, self.number = (
            message_tables[0][name][0].as_py() for name in ("side", "block")
        )
        self.ids, self.shards, routes, peers, send_counts, recv_counts = next(
            self.open("index")
        )
        self._routes = dict(
            zip(peers.tolist(), np.split(routes, send_counts.cumsum()[:-1]))
        )
        self._cuts = recv_counts.cumsum()[:-1]
        self._width = recv_counts.sum()

    def slices(self) -> Iterator[BlockSlice]:
        """Yield the members and their entries in slices of bounded size."""
        for first_member, *entries in self.open("entries"):
            members = first_member + np.arange(len(entries[0]))
            yield BlockSlice(
                members,
                BlockEntries(*entries),
                _make_vector_selector(self.own, members),
                self.other,
            )

    def whole(self) -> BlockSlice:
        """Return all members and their entries as a single slice."""
        _, *entries = map(np.concatenate, zip(*self.open("entries")))
        return BlockSlice(
            np.arange(len(self.ids)), BlockEntries(*entries), self.own, self.other
        )

    def open(self, name: str) -> Iterator[list[np.ndarray]]:
        """Deserialize the messages with the given name, ordered by source."""
        return (
            arrays
            for table in self._parcels
            for _, arrays in _deserialize_messages(table, name)
        )

    def own(self, name: str) -> np.ndarray:
        """Return the vectors of this block's members."""
        return self._stacked(f"{self.side} {name}", len(self.ids))

    def other(self, name: str) -> np.ndarray:
        """Return the vectors received from the opposite side."""
        return self._stacked(f"{OPPOSITE_SIDE[self.side]} {name}", self._width)

    def hold(self, name: str, vectors: np.ndarray) -> None:
        """Cache ``vectors`` as the members' vectors for the rest of the task."""
        self._opened[f"{self.side} {name}"] = vectors

    def keep(self, name: str, vectors: np.ndarray) -> BlockMessage:
        """Build a message that carries the members' vectors to a later task on this block."""
        return BlockMessage(
            self.side, self.number, f"{self.side} {name}", self.number, pack(vectors)
        )

    def send(self, name: str, vectors: np.ndarray) -> Iterator[BlockMessage]:
        """Send each member's vector to the opposite-side blocks that store one of its pairs."""
        payloads = (vectors[route] for route in self._routes.values())
        return self._addressed(f"{self.side} {name}", payloads)

    def send_guest_sums(
        self, aggregate: Callable[[BlockSlice], np.ndarray]
    ) -> Iterator[BlockMessage]:
        """Send each guest movie's vector of partial sums to that movie's own block."""
        for movie_block, members, columns, *entries in self.open("guests"):
            guests = BlockSlice(
                members,
                BlockEntries(*entries),
                _make_vector_selector(self.other, columns),
                self.own,
            )
            data = pack(np.array([self.number]), members, aggregate(guests))
            yield BlockMessage(
                OPPOSITE_SIDE[self.side],
                movie_block.item(),
                "guest sums",
                self.number,
                data,
            )

    def guest_sums(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the member indices and partial sums received from each host block."""
        for user_block, members, sums in self.open("guest sums"):
            yield self._routes[user_block.item()][members], sums

    def reply(self, vectors: np.ndarray) -> Iterator[BlockMessage]:
        """Send back one vector for each vector received from the opposite side."""
        return self._addressed("reply", np.split(vectors, self._cuts))

    def replies(self, width: int) -> np.ndarray:
        """Sum the reply vectors by member."""
        sums = np.zeros((len(self.ids), width))
        for route, (vectors,) in zip(
            self._routes.values(), self.open("reply"), strict=True
        ):
            sums[route] += vectors
        return sums

    def _addressed(
        self, name: str, payloads: Iterable[np.ndarray]
    ) -> Iterator[BlockMessage]:
        for peer, payload in zip(self._routes, payloads):
            yield BlockMessage(
                OPPOSITE_SIDE[self.side], peer, name, self.number, pack(payload)
            )

    def _stacked(self, name: str, n_rows: int) -> np.ndarray:
        if name not in self._opened:
            offset = 0
            for (chunk,) in self.open(name):
                if name not in self._opened:
                    self._opened[name] = np.empty((n_rows, chunk.shape[1]), chunk.dtype)
                self._opened[name][offset : offset + len(chunk)] = chunk
                offset += len(chunk)
        return self._opened[name]


class RatingBlocks:
    """Valid ratings partitioned into ``n_blocks`` blocks per side.

    A movie is a guest of each user block in which it has at least ``min_guest_pairs`` pairs. User
    vectors contribute to such movies only in passes that exchange the guests' partial sums.
    """

    def __init__(
        self,
        ratings: DataFrame,
        shards: Shards,
        n_blocks: int,
        min_guest_pairs: float = np.inf,
    ):
        def pack_cell(packed_ratings: pa.Table) -> pa.Table:
            return _serialize_messages(
                _pack_cell(_unpack_ratings(packed_ratings), n_blocks, min_guest_pairs)
            )

        self.shards = shards
        self.n_blocks = n_blocks
        self._pinned = {}
        user_block, movie_block = (
            self._block_of(f"{side}_id", f"{side}_shard") for side in OPPOSITE_SIDE
        )
        rows = reduce(shards.assign, OPPOSITE_SIDE, ratings).selectExpr(
            *(f"bigint({side}_id) AS {side}_id" for side in OPPOSITE_SIDE),
            *(f"{side}_shard" for side in OPPOSITE_SIDE),
            "double(rating) AS rating",
            f"int({user_block} * {n_blocks} + {movie_block}) AS cell",
        )
        n_partitions = max(
            int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_blocks
        )
        self._stored = materialize(
            rows.mapInArrow(_pack_ratings, _PACKED_RATINGS_SCHEMA)
            .repartitionById(min(n_partitions, n_blocks**2), "cell")
            .groupBy("cell")
            .applyInArrow(pack_cell, _MESSAGE_SCHEMA)
            .withColumn("task", expr("int(2 * block + int(side = 'user'))"))
            .repartitionById(2 * n_blocks, "task")
            .groupBy("task")
            .applyInArrow(
                lambda cells: _serialize_messages(_pack_block(cells)), _MESSAGE_SCHEMA
            )
        )

    @staticmethod
    def even(
        ratings: DataFrame, min_blocks: int, ratings_per_block: int
    ) -> "RatingBlocks":
        """Build blocks of up to about ``ratings_per_block``, with no id over a quarter of one."""
        n_ratings = ratings.count()
        n_blocks = max(min_blocks, 1 + n_ratings // ratings_per_block)
        return RatingBlocks(
            ratings, Shards.of(ratings, 1 + n_ratings // (4 * n_blocks)), n_blocks
        )

    def pin(self, side: str, *messages: DataFrame) -> None:
        """Persist a side's partitioned blocks and any materialized messages for later passes."""
        rows = self._dealt(reduce(DataFrame.union, messages, self._stored), side)
        self._pinned[side] = pin(rows.sortWithinPartitions("block"))

    def release(self) -> None:
        """Release the materialized and pinned blocks."""
        release(self._stored, *self._pinned.values())

    def deliver(
        self,
        side: str,
        vectors_df: DataFrame,
        name: str,
        width: int,
        n_private: int = 0,
    ) -> DataFrame:
        """Build messages that distribute a side's ``(id, vector)`` rows to both sides' blocks.

        The first ``n_private`` elements of each vector are not sent to the opposite side.
        """

        def distribute_vectors(block: RatingBlock) -> Iterator[BlockMessage]:
            yield block.keep(name, block.own(name))
            yield from block.send(name, block.own(name)[:, n_private:])

        return self.start(
            side, vectors_df, name, width, distribute_vectors, with_entries=False
        )

    def start(
        self,
        side: str,
        vectors_df: DataFrame,
        name: str,
        width: int,
        kernel: Callable[[RatingBlock], Iterable[BlockMessage]],
        with_entries: bool = True,
    ) -> DataFrame:
        """Load ``(id, vector)`` rows into a side's blocks as ``name`` and run ``kernel`` on each.

        Returns the emitted messages. Ids without a row get a zero vector. If ``vectors_df`` has a
        ``shard`` column, each shard has its own vector.
        """

        def load_and_run(
            block_table: pa.Table, rows: pa.Table
        ) -> Iterator[BlockMessage]:
            if len(block_table):
                block = RatingBlock(block_table)
                block.hold(name, _gather_member_vectors(block, rows, width))
                yield from kernel(block)

        rows = (
            vectors_df
            if "shard" in vectors_df.columns
            else self.shards.copies(vectors_df, side)
        )
        rows = rows.selectExpr(
            "id", "shard", "vector", f"{self._block_of('id', 'shard')} AS block"
        )
        return (
            self._blocks(side, with_entries)
            .groupBy("block")
            .cogroup(rows.repartitionById(self.n_blocks, "block").groupBy("block"))
            .applyInArrow(
                lambda block_table, rows: _serialize_messages(
                    load_and_run(block_table, rows)
                ),
                _MESSAGE_SCHEMA,
            )
        )

    def relay(
        self,
        side: str,
        messages: DataFrame,
        kernel: Callable[[RatingBlock], Iterable[BlockMessage]],
    ) -> DataFrame:
        """Deliver ``messages`` to a side's blocks and return the messages ``kernel`` emits."""
        return self.rows(
            side,
            messages,
            lambda block: _serialize_messages(kernel(block)),
            _MESSAGE_SCHEMA,
        )

    def rows(
        self,
        side: str,
        messages: DataFrame | None,
        kernel: Callable[[RatingBlock], pa.Table],
        schema: str,
        with_entries: bool = True,
    ) -> DataFrame:
        """Deliver any ``messages`` to a side's blocks and return the rows ``kernel`` produces."""

        def run_kernel(*tables: pa.Table) -> pa.Table:
            result = kernel(RatingBlock(*tables)) if len(tables[0]) else pa.table({})
            return pa.Table.from_batches(result.to_batches(10_000), result.schema)

        blocks = self._blocks(side, with_entries).groupBy("block")
        if messages is None:
            return blocks.applyInArrow(
                lambda block_table: run_kernel(block_table), schema
            )
        cogrouped = blocks.cogroup(self._dealt(messages, side).groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block_table, incoming: run_kernel(block_table, incoming), schema
        )

    def sums(
        self, side: str, messages: DataFrame | None = None, name: str = ""
    ) -> DataFrame:
        """Return the rating count ``n`` and rating sum ``total`` for each shard of each ``id``.

        If ``name`` is given, also return ``vector``: the sum of the opposite side's vectors sent
        under that name, counted once per rating.
        """

        def sum_vectors(block_slice: BlockSlice) -> np.ndarray:
            _, columns, _, counts = block_slice.entries
            return np.column_stack(
                [
                    block_slice.total(counts * x[columns])
                    for x in block_slice.other(name).T
                ]
            )

        def aggregate_block(block: RatingBlock) -> pa.Table:
            sums = dict(zip(("n", "total"), next(block.open("totals"))))
            if name:
                sums["vector"] = matrix_to_list_column(
                    np.vstack(
                        [sum_vectors(block_slice) for block_slice in block.slices()]
                    )
                )
            return pa.table({"id": block.ids, **sums})

        schema = "id bigint, n bigint, total double" + (
            ", vector array<double>" if name else ""
        )
        return self.rows(
            side, messages, aggregate_block, schema, with_entries=bool(name)
        )

    def gram_product(
        self,
        movies: DataFrame,
        width: int,
        cells: Callable[[BlockEntries], np.ndarray],
        scale: Callable[[np.ndarray], np.ndarray] = np.ones_like,
    ) -> DataFrame:
        """Multiply ``A.T @ D @ A`` by the movies' ``(id, vector)`` without shuffling user vectors.

        ``cells`` computes the values of ``A``, and ``scale`` computes the diagonal of ``D`` from
        each user's rating count. The shards of a skewed user first exchange their partial sums.
        """
        n_blocks = self.n_blocks

        def compute_user_sums(users: BlockSlice) -> Iterator[np.ndarray]:
            yield users.total(users.entries.counts)
            values = cells(users.entries)
            for component in users.other("vector").T:
                yield users.total(values * component.copy()[users.entries.columns])

        def broadcast_shard_sums(block: RatingBlock) -> list[BlockMessage]:
            is_sharded = block.shards > 0
            sums = compute_user_sums(block.whole())
            data = pack(
                block.ids[is_sharded], np.column_stack([s[is_sharded] for s in sums])
            )
            return [
                BlockMessage("user", target, "shared", block.number, data)
                for target in range(n_blocks)
            ]

        def multiply(block: RatingBlock) -> Iterator[BlockMessage]:
            users = block.whole()
            sums, (degrees, columns, *_) = (
                _merge_shard_sums(block, compute_user_sums(users)),
                users.entries,
            )
            values = cells(users.entries) * np.repeat(scale(next(sums)), degrees)
            products = [
                np.bincount(columns, values * np.repeat(component, degrees))
                for component in sums
            ]
            return block.reply(np.column_stack(products))

        def sum_replies(block: RatingBlock) -> pa.Table:
            return pa.table(
                {"id": block.ids, "vector": matrix_to_list_column(block.replies(width))}
            )

        messages = self.deliver("movie", movies, "vector", width)
        if "user" in self.shards.busy:
            messages = messages.union(
                self.relay("user", messages, broadcast_shard_sums)
            )
        replies = self.relay("user", messages, multiply)
        schema = "id bigint, vector array<double>"
        shard_sums = self.rows(
            "movie", replies, sum_replies, schema, with_entries=False
        )
        sum_exprs = ", ".join(f"sum(vector[{j}])" for j in range(width))
        return shard_sums.groupBy("id").agg(expr(f"array({sum_exprs}) AS vector"))

    def _block_of(self, key: str, shard: str) -> str:
        return f"int((pmod(xxhash64(7, bigint({key})), {1 << 30}) + {shard}) % {self.n_blocks})"

    def _blocks(self, side: str, with_entries: bool) -> DataFrame:
        if not with_entries:
            return self._dealt(self._stored.filter("name IN ('index', 'totals')"), side)
        return (
            self._pinned[side]
            if side in self._pinned
            else self._dealt(self._stored, side)
        )

    def _dealt(self, messages: DataFrame, side: str) -> DataFrame:
        side_messages = messages.filter(f"side = '{side}'").withColumn(
            "block", expr("int(block)")
        )
        return side_messages.repartitionById(self.n_blocks, "block")


def _make_vector_selector(
    get_vectors: Callable[[str], np.ndarray], rows: np.ndarray
) -> Callable[[str], np.ndarray]:
    """Return a cached function that selects ``rows`` from the vectors with a given name."""
    return cache(lambda name: get_vectors(name)[rows])


def _serialize_messages(messages: Iterable[BlockMessage]) -> pa.Table:
    """Serialize messages to an Arrow table, splitting payloads into rows of bounded size."""
    fields = map(str.split, _MESSAGE_SCHEMA.split(","))
    schema = pa.schema(
        [(name, _MESSAGE_ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    rows = (
        message._asdict()
        | {"offset": offset, "data": message.data[offset : offset + _MAX_ROW_BYTES]}
        for message in messages
        for offset in range(0, len(message.data), _MAX_ROW_BYTES)
    )
    batches = [pa.RecordBatch.from_pylist([row], schema) for row in rows]
    return pa.Table.from_batches(batches, schema)


def _deserialize_messages(
    rows: pa.Table, name: str
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield the source and arrays of each message with the given name."""
    indices = np.flatnonzero(pc.equal(rows["name"], name).to_numpy())
    indices = indices[np.argsort(rows["offset"].to_numpy()[indices])]
    sources = rows["source"].to_numpy()[indices]
    data = rows["data"]
    for source in np.unique(sources).tolist():
        yield source, unpack(
            b"".join(data[row].as_buffer() for row in indices[sources == source])
        )


def _index_members(
    ids: np.ndarray, shards: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids and shards of the sorted distinct members, and each input's member index."""
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    if not shards.any():
        return unique_ids, np.zeros(len(unique_ids), np.int32), inverse
    composite_keys, inverse = np.unique(inverse << 32 | shards, return_inverse=True)
    return unique_ids[composite_keys >> 32], composite_keys.astype(np.int32), inverse


def _pack_ratings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack many ratings of one cell into each row, so Spark does not sort a row per rating."""

    def pack_batch(ratings: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ratings = ratings.take(
            np.lexsort([ratings[key].to_numpy() for key in ("user_id", "cell")])
        )
        boundaries = np.union1d(
            find_group_boundaries(ratings, ["cell"]),
            range(0, len(ratings), _MAX_ROW_BYTES // 4),
        )
        for start, stop in pairwise(boundaries):
            columns = {
                name: ratings[name][start:stop].to_numpy() for name in _RATING_COLUMNS
            }
            columns["user_id"] = np.diff(columns["user_id"], prepend=0)
            packed = {name: [pack(values)] for name, values in columns.items()}
            yield pa.record_batch(
                {"cell": ratings["cell"][start : start + 1], **packed}
            )

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _BUNDLED_RATINGS:
            yield from pack_batch(pa.concat_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from pack_batch(pa.concat_batches(buffer))


def _unpack_ratings(packed_ratings: pa.Table) -> pa.Table:
    """Expand rows produced by :func:`_pack_ratings` into one row per rating."""

    def unpack_row(row: dict) -> pa.RecordBatch:
        columns = {name: unpack(row[name])[0] for name in _RATING_COLUMNS}
        columns["user_id"] = columns["user_id"].cumsum()
        cells = np.full(len(columns["rating"]), row["cell"], np.int32)
        return pa.record_batch({**columns, "cell": cells})

    return pa.Table.from_batches(map(unpack_row, packed_ratings.to_pylist()))


def _pack_cell(
    ratings: pa.Table, n_blocks: int, min_guest_pairs: float
) -> Iterator[BlockMessage]:
    """Pack a cell, the pairs shared by a user block and a movie block, into messages for both."""
    users, movies = (
        _index_members(
            ratings[f"{side}_id"].to_numpy(), ratings[f"{side}_shard"].to_numpy()
        )
        for side in OPPOSITE_SIDE
    )
    pairs, pair_indices = np.unique(users[2] << 32 | movies[2], return_inverse=True)
    counts = np.bincount(pair_indices)
    means = np.bincount(pair_indices, ratings["rating"].to_numpy()) / counts
    counts = counts.astype(np.min_scalar_type(counts.max()))
    indices = {"user": (pairs >> 32).astype(np.int32), "movie": pairs.astype(np.int32)}
    blocks = dict(zip(OPPOSITE_SIDE, divmod(ratings["cell"][0].as_py(), n_blocks)))
    is_guest = np.bincount(indices["movie"]) >= min_guest_pairs
    is_guest_pair = is_guest[indices["movie"]]
    is_stored = {"user": np.ones_like(is_guest_pair), "movie": ~is_guest_pair}
    send_mask = {
        side: np.bincount(indices[side], is_stored[other]) > 0
        for side, other in OPPOSITE_SIDE.items()
    }

    def build_entries(side: str, mask: np.ndarray) -> BlockEntries:
        members = indices[side][mask]
        order = np.flatnonzero(mask)[np.argsort(members, kind="stable")]
        degrees = np.bincount(members, minlength=len(send_mask[side]))
        return BlockEntries(
            degrees, indices[OPPOSITE_SIDE[side]][order], means[order], counts[order]
        )

    for (side, other), (ids, shards, _) in zip(OPPOSITE_SIDE.items(), (users, movies)):
        degrees, columns, *values = build_entries(side, is_stored[side])
        positions = send_mask[other].cumsum(dtype=np.int32)
        make_message = partial(BlockMessage, side, blocks[side], source=blocks[other])
        yield make_message(
            "index", data=pack(ids, shards, send_mask[side], positions[-1:])
        )
        yield make_message(
            "entries", data=pack(degrees, positions[columns] - 1, *values)
        )
    if is_guest.any():
        guests, (user_block, movie_block) = np.flatnonzero(is_guest), blocks.values()
        degrees, *entry_arrays = build_entries("movie", is_guest_pair)
        totals = (
            np.bincount(indices["movie"], x)[guests] for x in (counts, counts * means)
        )
        yield BlockMessage(
            "user",
            user_block,
            "guests",
            movie_block,
            pack(guests, degrees[guests], *entry_arrays),
        )
        yield BlockMessage(
            "movie", movie_block, "totals", user_block, pack(guests, *totals)
        )


def _pack_block(cells: pa.Table) -> Iterator[BlockMessage]:
    """Merge a block's cells so that each member's entries are contiguous."""
    side = cells["side"][0].as_py()
    block = cells["block"][0].as_py()
    peers, cell_indexes = zip(*_deserialize_messages(cells, "index"))
    boundaries = np.cumsum([len(ids) for ids, *_ in cell_indexes])[:-1]
    send_counts = np.array([send_mask.sum() for _, _, send_mask, _ in cell_indexes])
    ids, shards, send_mask, recv_counts = map(np.concatenate, zip(*cell_indexes))
    del cell_indexes
    ids, shards, member_indices = _index_members(ids, shards)
    member_indices = member_indices.astype(np.int32)
    index = pack(
        ids,
        shards,
        member_indices[send_mask],
        np.array(peers),
        send_counts,
        recv_counts,
    )
    yield BlockMessage(side, block, "index", block, index)

    routes = dict(zip(peers, np.split(member_indices, boundaries)))
    column_offsets = dict(zip(peers, (recv_counts.cumsum() - recv_counts).tolist()))
    degrees, n_ratings, totals = _compute_member_totals(cells, routes, len(ids))
    yield BlockMessage(side, block, "totals", block, pack(n_ratings, totals))
    for slice_index, data in enumerate(
        _pack_slices(cells, routes, column_offsets, degrees)
    ):
        yield BlockMessage(side, block, "entries", slice_index, data)
    for movie_block, (guests, guest_degrees, users, *values) in _deserialize_messages(
        cells, "guests"
    ):
        entries = guest_degrees, routes[movie_block][users], *values
        data = pack(
            np.array([movie_block]),
            guests,
            guests + column_offsets[movie_block],
            *entries,
        )
        yield BlockMessage(side, block, "guests", movie_block, data)


def _compute_member_totals(
    cells: pa.Table, routes: dict[int, np.ndarray], n_members: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each member's entry count, plus its rating count and sum including guest pairs."""
    degrees = np.zeros(n_members, np.int64)
    sums = np.zeros((2, n_members))
    for peer, (cell_degrees, _, means, counts) in _deserialize_messages(
        cells, "entries"
    ):
        members = np.repeat(routes[peer], cell_degrees)
        degrees[routes[peer]] += cell_degrees
        sums += [
            np.bincount(members, values, n_members)
            for values in (counts, counts * means)
        ]
    for peer, (guests, *guest_totals) in _deserialize_messages(cells, "totals"):
        sums[:, routes[peer][guests]] += guest_totals
    return degrees, sums[0].astype(np.int64), sums[1]


def _pack_slices(
    cells: pa.Table,
    routes: dict[int, np.ndarray],
    column_offsets: dict[int, int],
    degrees: np.ndarray,
) -> Iterator[bytes]:
    """Regroup entries from cells into slices, deserializing only one cell or slice at a time."""
    _, slice_starts = np.unique(
        (degrees.cumsum() - degrees) // _SLICE_ENTRIES, return_index=True
    )
    boundaries = [*slice_starts, len(degrees)]
    slice_chunks = [[] for _ in slice_starts]
    for peer, (cell_degrees, columns, *values) in _deserialize_messages(
        cells, "entries"
    ):
        arrays = (
            np.repeat(routes[peer], cell_degrees),
            columns + column_offsets[peer],
            *values,
        )
        for chunks, (start, stop) in zip(
            slice_chunks, pairwise(np.searchsorted(arrays[0], boundaries))
        ):
            chunks.append(pack(*(array[start:stop] for array in arrays)))
    for first_member, stop in pairwise(boundaries):
        members, *entries = map(np.concatenate, zip(*map(unpack, slice_chunks.pop(0))))
        order = np.argsort(members, kind="stable")
        yield pack(
            np.array([first_member]),
            degrees[first_member:stop],
            *(array[order] for array in entries),
        )


def _gather_member_vectors(
    block: RatingBlock, rows: pa.Table, width: int
) -> np.ndarray:
    input_vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    ids, _, indices = _index_members(
        np.concatenate([block.ids, rows["id"].to_numpy()]),
        np.concatenate([block.shards, rows["shard"].to_numpy()]),
    )
    vectors = np.zeros((len(ids), width), input_vectors.dtype)
    vectors[indices[len(block.ids) :]] = input_vectors
    return vectors if len(ids) == len(block.ids) else vectors[indices[: len(block.ids)]]


def _merge_shard_sums(
    block: RatingBlock, sums: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield per-member sums, replacing each shard's partial sum with the total for its id."""
    is_sharded = block.shards > 0
    if not is_sharded.any():
        yield from sums
        return
    ids, partial_sums = map(np.concatenate, zip(*block.open("shared")))
    ids, inverse = np.unique(ids, return_inverse=True)
    for member_sums, shard_sums in zip(sums, partial_sums.T):
        member_sums[is_sharded] = np.bincount(inverse, shard_sums)[
            np.searchsorted(ids, block.ids[is_sharded])
        ]
        yield member_sums
