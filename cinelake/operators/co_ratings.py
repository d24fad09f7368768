"""Item-item similarity from co-ratings, via a blocked product of the user-movie matrix with itself.

Movies are hashed into as few blocks as the workload allows, and each user's history is split into
one segment per block. A tile receives the segments for two blocks, packed for many users at a time,
and one copy of its movies' audience statistics. It counts common users and returns only each
movie's top neighbors. Heavy users, who rated a large fraction of all movies, would cause a pair
explosion in the tiles. Regardless of their number, each is instead encoded as one bit in a
per-movie bitset, and the bitsets are intersected 64 bits at a time.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when, zeroifnull

from cinelake.functions.scores import TIE_DECIMALS, desc_rounded
from cinelake.operators import tiles
from cinelake.operators.hot_keys import HotKeys
from cinelake.operators.ordering import number_rows, top_per_group
from cinelake.operators.packed import pack, unpack
from cinelake.operators.tiles import (
    select_top_k_per_row,
    expand_ranges,
    find_group_boundaries,
)
from cinelake.session import run_in_parallel
from cinelake.sources.storage import materialize

_MIN_COMMON_USERS = 2
# A heavy user has rated at least this fraction of all movies, which caps the bitset length at 32
# times the mean audience size.
_HEAVY_SHARE = 1 / 32
_MAX_BLOCK_MOVIES = 50_000
_MAX_BLOCK_PAIRS = 3_000_000
# Approximate number of user-movie pairs per user group when splitting histories.
_GROUP_PAIRS = 500_000
_PRODUCTS_PER_STEP = 2_000_000


def find_co_rated_movies(
    ratings: DataFrame,
    k: int,
    heavy_threshold: int = 2_000,
    products_per_tile: int = 16_000_000,
) -> DataFrame:
    """Return each movie's exact top ``k`` neighbors by cosine similarity of their audiences.

    Neighbors must have at least two users in common. ``heavy_threshold`` and ``products_per_tile``
    (the target workload per tile) affect only performance.
    """
    pairs = materialize(ratings.select("user_id", "movie_id").distinct())
    user_counts, n_movies, hot_users = run_in_parallel(
        ratings.sparkSession,
        lambda: materialize(pairs.groupBy("user_id").count()),
        pairs.select("movie_id").distinct().count,
        partial(HotKeys, pairs, "user_id"),
    )
    is_heavy = col("count") > max(heavy_threshold, _HEAVY_SHARE * n_movies)
    n_rated = when(~is_heavy, col("count"))
    n_heavy, n_pairs, n_products = user_counts.agg(
        count_if(is_heavy),
        zeroifnull(F.sum(n_rated)),
        zeroifnull(F.sum(F.pow(n_rated, 2))),
    ).first()
    min_blocks_for_memory = max(
        n_movies / _MAX_BLOCK_MOVIES, n_pairs / _MAX_BLOCK_PAIRS
    )
    n_blocks = 1 + int(
        max(math.sqrt(n_products / products_per_tile), min_blocks_for_memory)
    )

    heavy_users = user_counts.filter(is_heavy)
    movies = _summarize_movie_audiences(pairs, heavy_users, n_heavy, hot_users)
    light_pairs = (
        hot_users.join(pairs, heavy_users, "left").filter("count IS NULL")
        if n_heavy
        else pairs
    )
    candidates = _find_tile_partners(
        light_pairs, movies, n_blocks, 1 + n_pairs // _GROUP_PAIRS, k
    )
    if n_heavy >= _MIN_COMMON_USERS:
        candidates = candidates.unionByName(_find_heavy_user_partners(movies, k))
    deduped = (
        candidates.repartition("movie_id")
        .groupBy("movie_id", "other_movie_id")
        .agg(expr("max(n_common) AS n_common"), expr("max(cosine) AS cosine"))
    )
    top_k = top_per_group(
        deduped, ["movie_id"], [desc_rounded("cosine"), "other_movie_id"], k
    )
    return top_k.select("movie_id", "place", "other_movie_id", "n_common", "cosine")


def _summarize_movie_audiences(
    pairs: DataFrame, heavy_users: DataFrame, n_heavy: int, hot_users: HotKeys
) -> DataFrame:
    """Return ``(movie_id, audience, heavy_users)``; the last column is a bitset of 64-bit words."""
    movies = pairs.groupBy("movie_id").agg(count("*").alias("audience"))
    if not n_heavy:
        return materialize(movies.selectExpr("*", "array(0L) AS heavy_users"))
    words = (
        hot_users.join(pairs, number_rows(heavy_users, ["user_id"]))
        .groupBy("movie_id", expr("int(place DIV 64) AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64))) AS bits"))
        .groupBy("movie_id")
        .agg(expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
    )
    bitset_expr = (
        f"transform(sequence(0, {n_heavy // 64}), word -> coalesce(words[word], 0L))"
    )
    joined = movies.join(words, "movie_id", "left").withColumn(
        "heavy_users", expr(bitset_expr)
    )
    return materialize(joined.drop("words"))


def _find_tile_partners(
    pairs: DataFrame, movies: DataFrame, n_blocks: int, n_groups: int, k: int
) -> DataFrame:
    """Find the top neighbors per tile, among movies that share at least one non-heavy user."""
    # Set the partition count explicitly, or AQE would coalesce this small input into a few tasks.
    n_partitions = max(
        int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_groups
    )
    block = expr(f"int(pmod(xxhash64(movie_id), {n_blocks})) AS block")
    histories = (
        pairs.selectExpr(
            "user_id",
            "movie_id",
            f"int(pmod(xxhash64(user_id), {n_partitions})) AS lot",
        )
        .dropna()
        .repartitionById(n_partitions, "lot")
        .select("*", block)
        .groupBy("lot")
        .applyInArrow(
            lambda rows: _split_histories_by_tile(rows),
            "low int, high int, data binary",
        )
    )
    audiences = (
        movies.dropna()
        .select("*", block)
        .sortWithinPartitions("block", "movie_id")
        .mapInArrow(_pack_movies, "block int, data binary")
        .selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS other")
        .selectExpr(
            "least(block, other) AS low", "greatest(block, other) AS high", "data"
        )
    )
    histories, audiences = (
        df.withColumn("tile", expr("int(bigint(high) * (high + 1) DIV 2 + low)"))
        .repartitionById(min(n_partitions, math.comb(n_blocks + 1, 2)), "tile")
        .groupBy("tile")
        for df in (histories, audiences)
    )
    return histories.cogroup(audiences).applyInArrow(
        lambda segments, movie_stats: _score_tile_partners(segments, movie_stats, k),
        "movie_id bigint, other_movie_id bigint, n_common bigint, cosine double",
    )


def _split_histories_by_tile(pairs: pa.Table) -> pa.Table:
    """For each pair of blocks, pack the history segments of users who rated a movie in both."""
    users = np.unique(pairs["user_id"].to_numpy(), return_inverse=True)[1]
    blocks = pairs["block"].to_numpy()
    movies = pairs["movie_id"].to_numpy()
    order = np.lexsort((movies, users, blocks))
    segments = {}
    for rows in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
        segments[int(blocks[rows[0]])] = (
            *np.unique(users[rows], return_counts=True),
            movies[rows],
        )

    def select_segments(block: int, other: int) -> tuple[np.ndarray, np.ndarray]:
        raters, lengths, movie_ids = segments[block]
        mask = (
            lengths > 1
            if block == other
            else np.isin(raters, segments[other][0], kind="table")
        )
        return lengths[mask].astype(np.int32), movie_ids[np.repeat(mask, lengths)]

    rows = [
        {"low": low, "high": high, "data": pack(*left, *select_segments(high, low))}
        for low, high in combinations_with_replacement(segments, 2)
        if len((left := select_segments(low, high))[0])
    ]
    schema = pa.schema({"low": pa.int32(), "high": pa.int32(), "data": pa.binary()})
    return pa.Table.from_pylist(rows, schema)


def _pack_movies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for start, stop in pairwise(find_group_boundaries(batch, ["block"])):
            rows = batch[start:stop]
            ids = rows["movie_id"].to_numpy()
            audience = rows["audience"].to_numpy()
            data = pack(
                ids.astype(np.int64), audience, _to_bitset_matrix(rows["heavy_users"]).T
            )
            yield pa.record_batch({"block": rows["block"][:1], "data": [data]})


def _find_heavy_user_partners(movies: DataFrame, k: int) -> DataFrame:
    """Find the top neighbors by heavy-user overlap only, which is exact for pairs no tile covers.

    Movies with identical bitsets rank their neighbors identically, so only one representative per
    bitset is queried. Among candidates with identical bitsets, only those with the smallest
    audiences can reach the top ``k``.
    """
    popcount_expr = (
        "aggregate(heavy_users, 0, (total, bits) -> total + bit_count(bits))"
    )
    eligible = movies.filter(f"{popcount_expr} >= {_MIN_COMMON_USERS}")
    pruned = top_per_group(eligible, ["heavy_users"], ["audience", "movie_id"], k + 1)
    candidates = materialize(
        pruned.withColumnRenamed("movie_id", "key").selectExpr("*", "0L AS cell")
    )
    queries = candidates.filter("place = 1")
    schema = "key bigint, other_movie_id bigint, other_audience bigint, n_common bigint"
    matches = tiles.match_in_tiles(
        *tiles.assign_tiles(queries, candidates),
        partial(_find_top_candidates, k=k + 1),
        schema,
    )
    order = [expr("n_common * n_common / other_audience").desc(), "other_movie_id"]
    return (
        eligible.join(queries.select("heavy_users", "key"), "heavy_users")
        .join(materialize(top_per_group(matches, ["key"], order, k + 1)), "key")
        .filter("movie_id != other_movie_id")
        .selectExpr(
            "movie_id",
            "other_movie_id",
            "n_common",
            "n_common / sqrt(double(audience) * other_audience) AS cosine",
        )
    )


def _to_bitset_matrix(heavy_users: pa.ListArray) -> np.ndarray:
    """Convert bitsets to a matrix with one row per 64-bit word and one column per movie."""
    return (
        heavy_users.flatten().to_numpy().view(np.uint64).reshape(len(heavy_users), -1).T
    )


def _find_top_candidates(searchers: pa.RecordBatch, members: pa.RecordBatch, k: int):
    n_common = np.zeros((len(searchers), len(members)), np.int64)
    for query_bits, candidate_bits in zip(
        _to_bitset_matrix(searchers["heavy_users"]),
        _to_bitset_matrix(members["heavy_users"]),
    ):
        n_common += np.bitwise_count(query_bits[:, None] & candidate_bits)
    audience = members["audience"].to_numpy()
    rows, columns = select_top_k_per_row(
        n_common**2 / audience, n_common >= _MIN_COMMON_USERS, k
    )
    query_keys = searchers["key"].to_numpy()
    candidate_keys = members["key"].to_numpy()
    return (
        query_keys[rows],
        candidate_keys[columns],
        audience[columns],
        n_common[rows, columns],
    )


def _score_tile_partners(segments: pa.Table, movie_stats: pa.Table, k: int) -> pa.Table:
    ids, audience, heavy_users = _unpack_rows(movie_stats)
    results = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
    if len(segments):
        left_lengths, left, right_lengths, right = _unpack_rows(segments)
        left, right = (
            pc.index_in(side, pa.array(ids)).to_numpy() for side in (left, right)
        )
        for a, b, n_common in _count_common_users(
            left, left_lengths, right, right_lengths
        ):
            for word in heavy_users.T[heavy_users.any(axis=0)]:
                n_common += np.bitwise_count(word[a] & word[b])
            is_valid = (n_common >= _MIN_COMMON_USERS) & (a != b)
            a = a[is_valid]
            b = b[is_valid]
            n_common = n_common[is_valid]
            cosine = n_common / np.sqrt(audience[a].astype(float) * audience[b])
            results.append((ids[a], ids[b], n_common, cosine))
            if segments["low"][0] != segments["high"][0]:
                results.append((ids[b], ids[a], n_common, cosine))
            results = [_top_k_partners(*map(np.concatenate, zip(*results)), k)]
    return pa.table(
        list(results[0]), ["movie_id", "other_movie_id", "n_common", "cosine"]
    )


def _unpack_rows(rows: pa.Table) -> Iterator[np.ndarray]:
    return map(np.concatenate, zip(*(unpack(data.as_py()) for data in rows["data"])))


def _top_k_partners(
    movie_ids: np.ndarray,
    other_ids: np.ndarray,
    n_common: np.ndarray,
    cosine: np.ndarray,
    k: int,
):
    order = np.lexsort((other_ids, -cosine.round(TIE_DECIMALS), movie_ids))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(movie_ids[order], movie_ids[order]) < k
    ]
    return movie_ids[top_k], other_ids[top_k], n_common[top_k], cosine[top_k]


def _count_common_users(
    left: np.ndarray,
    left_lengths: np.ndarray,
    right: np.ndarray,
    right_lengths: np.ndarray,
):
    """Yield the sparse product of both sides as (left, right, user count), chunked by left movie."""
    order = np.argsort(left)
    users = np.repeat(np.arange(len(left_lengths), dtype=np.int32), left_lengths)[order]
    left = left[order]
    right_starts = right_lengths.cumsum() - right_lengths
    chunk_ids = np.bincount(left, right_lengths[users]).cumsum() // _PRODUCTS_PER_STEP
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids[left])) + 1), len(left)]
    ):
        raters = users[start:stop]
        left_idx, right_idx = expand_ranges(right_starts[raters], right_lengths[raters])
        pair_keys = (left[start:stop].astype(np.int64) << 32)[left_idx] | right[
            right_idx
        ]
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        yield pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts
