"""Exact cosine search over sparse TF-IDF vectors, without joining on every shared term.

If the rarest term that two vectors share is ``t``, their cosine is the dot product of their tails
(the suffixes that start at ``t``). This gives two pruning rules, both most effective on common
terms, whose tails are short:

* The cosine is at most the product of the two tail norms, stored as ``reach`` (Anastasiu and
  Karypis, "L2AP", 2014). Once a query has a lower bound (``floor``) for its matches, it can skip
  the postings of ``t`` whose tail norm is too small.
* Among postings whose tails have the same terms and counts, those with the largest tail norms
  dominate the rest. This also prunes large groups of duplicates and near duplicates.

A cheap first pass computes the lower bounds. A second pass scores every candidate that could still
meet them. The approximate search follows a wider first pass with one over neighbors of neighbors,
so its mean work per query does not grow with the corpus. Input vectors come from
:func:`cinelake.operators.tfidf.vectorize` and should be materialized.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, desc, expr

from cinelake.functions.scores import TIE_DECIMALS, desc_rounded
from cinelake.functions.sql import double
from cinelake.operators import tiles
from cinelake.operators.ordering import top_per_group
from cinelake.operators.tiles import (
    select_top_k_per_row,
    expand_ranges,
    flatten_list_column,
    search_sorted,
)
from cinelake.session import spread
from cinelake.sources.storage import materialize

# The first pass pairs a query's rarest terms with the postings that have the largest tail norms.
# These limits affect only performance, since the second pass covers any candidates they miss.
_IS_SEED_TERM = "(position < 4 OR position < 16 AND reach > 0.6)"
_SEED_POSTINGS_PER_TERM = 48

_COMBINED_TERMS = 4
# Minimum number of matches per vector that the approximate search expands to their neighbors.
_MIN_LINKS = 8

# The second pass splits a term's postings into bands by tail norm; common terms get more bands.
_MAX_BANDS = 64
_N_BANDS = f"least({_MAX_BANDS}, 1 + doc_freq DIV 1024)"

# Lower bounds are relaxed by this tolerance so that matches that tie after rounding are not pruned.
_SCORE_TOLERANCE = 2 * 10.0**-TIE_DECIMALS
_MIN_REACH_SQL = f"(floor - {double(_SCORE_TOLERANCE)}) / reach"
# Entry fields that determine which cells (candidate buckets) the entry is routed to.
_ROUTING_COLUMNS = ("term_id", "doc_freq", "reach")

# A term is treated as dense within a tile if it occurs in this fraction of the pairs.
_DENSE_SHARE = 0.004
# Tiles of long texts are scored in small batches of queries to bound memory.
_ENTRIES_PER_STEP = 50_000
# Approximate per-task limits on vectors sorted into tiles and on matches merged.
_TASK_VISITS, _TASK_MATCHES = 200_000, 800_000

_MATCH_SCHEMA = "key bigint, other_key bigint, cosine double"


def find_top_matches(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    quality: float = 1.0,
    tile_size: int = tiles.TILE_SIZE,
) -> DataFrame:
    """Return the top ``k`` targets for each query as ``(key, other_key, cosine, place)``.

    A target qualifies if it shares a term with the query and has a different owner. Ties are broken
    by the lower ``other_key``. With ``quality`` 1 the results are exact. Lower values prune more
    aggressively, but each query's cosines still sum to at least that fraction of the exact sum.
    """
    search = _TwoPassSearch(queries, targets, k, tile_size)
    target_postings = materialize(_prune_dominated_postings(targets, k))

    # Missed targets below this lower bound cannot cost more than the loss that `quality` allows.
    query_window = "OVER (PARTITION BY key)"
    slack = f"sum(cosine) {query_window} * {double((1 / quality - 1) / k)}"
    lower_bound = expr(
        f"if(count(*) {query_window} = {k}, min(cosine) {query_window}, 0) + {slack}"
    )
    seed_matches = materialize(
        _keep_top_matches(search.seed(target_postings), k).withColumn(
            "floor", lower_bound
        )
    )

    lower_bounds = seed_matches.filter("place = 1").select("key", "floor")
    query_terms = queries.selectExpr(
        "key", *(f"entries.{name} AS {name}" for name in _ROUTING_COLUMNS)
    )
    with_bounds = query_terms.join(lower_bounds, "key", "left").withColumn(
        "entries", arrays_zip(*_ROUTING_COLUMNS)
    )
    remaining_postings = materialize(
        _build_postings(with_bounds, "coalesce(floor, 0) AS floor")
        .filter(f"NOT {_IS_SEED_TERM} OR doc_freq > {_SEED_POSTINGS_PER_TERM}")
        .filter(f"{_MIN_REACH_SQL} <= 1")
    )
    return _keep_top_matches(
        search.sweep(remaining_postings, target_postings).plus(
            seed_matches.drop("place", "floor")
        ),
        k,
    )


def find_approximate_matches(
    vectors: DataFrame, k: int, n_terms: int = 12, n_holders: int = 32
) -> DataFrame:
    """Approximate :func:`find_top_matches` within ``vectors``, with bounded comparisons per vector.

    A *cell* is a candidate bucket keyed by one term, or by a combination of a vector's four
    highest-weighted or four most common terms. A query probes those combinations and its
    ``n_terms`` highest-weighted terms. In each cell it is compared with the vectors that have the
    largest share of their weight there: ``n_holders`` for a term, and a quarter of that for a
    combination. Rare terms find unusual matches, while combinations find matches made up of common
    terms only. Duplicate vectors count once toward a cell's limit and also get a dedicated cell.

    Vectors that exceed a cell's limit are found through their own matches: every vector is then
    compared with the nearest neighbors of its matches in either direction. Cosines are computed on
    the full vectors.
    """
    content_hashes = vectors.filter("size(entries) > 0").selectExpr(
        "key", "owner", "xxhash64(entries.term_id, entries.weight) AS content"
    )
    capped_vectors = materialize(_limit_duplicate_vectors(content_hashes, k))
    terms_sql = "transform(entries, e -> struct(e.weight, e.term_id))"
    sorted_terms = vectors.selectExpr(
        "key",
        "owner",
        f"sort_array({terms_sql}, false) AS heaviest",
        f"reverse({terms_sql}) AS commonest",
    )
    single_terms = sorted_terms.selectExpr(
        "key", "owner", "posexplode(heaviest) AS (rank, term)"
    ).selectExpr("key", "owner", f"rank < {n_terms} AS visited", "array(term) AS terms")
    masks_sql = (
        f"sequence(0, shiftleft(1, least(size(heaviest), {_COMBINED_TERMS})) - 1)"
    )
    subset_exprs = (
        f"transform(filter({masks_sql}, mask -> bit_count(mask) > 1), mask -> sort_array("
        f"filter(slice({column}, 1, {_COMBINED_TERMS}), (term, n) -> getbit(mask, n) = 1)))"
        for column in ("heaviest", "commonest")
    )
    term_combinations = sorted_terms.selectExpr(
        "key", "owner", "true", f"explode(array_union({', '.join(subset_exprs)}))"
    )
    cells = materialize(
        single_terms.union(term_combinations).selectExpr(
            "key",
            "owner",
            "visited",
            "xxhash64(sort_array(terms.term_id)) AS cell",
            "aggregate(terms.weight, 0D, (total, weight) -> total + weight * weight) AS share",
            f"if(size(terms) = 1, {n_holders}, {n_holders // 4}) AS room",
        )
    )
    order = [desc_rounded("share"), "key"]
    duplicate_keys = content_hashes.select("key").join(
        capped_vectors.filter("place = 1"), "key", "left_anti"
    )
    deduplicated = cells.join(materialize(duplicate_keys), "key", "left_anti")
    if _has_large_owner(vectors, k):
        deduplicated = top_per_group(deduplicated, ["cell", "owner"], order, k)
    top_members = top_per_group(deduplicated, ["cell"], order, n_holders).filter(
        "place <= room"
    )
    duplicate_aggs = expr("min(key) AS key"), expr("collect_list(key) AS sharers")
    duplicate_groups = materialize(
        capped_vectors.filter("repeated").groupBy("content").agg(*duplicate_aggs)
    )
    candidates = top_members.join(duplicate_groups, "key", "left").selectExpr(
        "cell", "explode(coalesce(sharers, array(key))) AS key"
    )
    candidates = materialize(
        candidates.union(capped_vectors.filter("repeated").select("content", "key"))
    )
    probes = (
        cells.filter("visited")
        .select("cell", "key")
        .union(content_hashes.select("content", "key"))
    )
    # Skip cells in which a vector would only be compared with itself.
    cell_flags = (
        probes.union(candidates)
        .groupBy("cell")
        .agg(expr("min(key) != max(key) AS shared"))
    )
    members = materialize(
        candidates.join(cell_flags.filter("shared"), "cell", "left_semi")
    )

    n_links = max(k, _MIN_LINKS)
    make_search = partial(_TwoPassSearch, vectors, vectors, tile_size=tiles.TILE_SIZE)
    links = materialize(
        _keep_top_matches(make_search(n_links).whole_cosines(probes, members), n_links)
    )
    neighbors, nearest_neighbors = _build_neighborhoods(links, 2 * n_links)
    two_hop_matches = make_search(k).whole_cosines(neighbors, nearest_neighbors)
    return _keep_top_matches(
        two_hop_matches.plus(nearest_neighbors.select("cell", "key", "cosine")), k
    )


def find_pairs_above_threshold(
    vectors: DataFrame, threshold: float, tile_size: int = tiles.TILE_SIZE
) -> DataFrame:
    """Return all ``(key, other_key, cosine)`` at or above a positive threshold, lower key first."""
    postings = _build_postings(vectors, f"{double(threshold)} AS floor")
    return (
        _TwoPassSearch(vectors, vectors, None, tile_size)
        .sweep(postings, postings)
        .rows.filter(
            f"key < other_key AND round(cosine, {TIE_DECIMALS}) >= {double(threshold)}"
        )
        .groupBy("key", "other_key")
        .agg(F.max("cosine").alias("cosine"))
    )


def _build_postings(vectors: DataFrame, *keep: str) -> DataFrame:
    entries = vectors.selectExpr(
        "key", *keep, "posexplode(entries) AS (position, entry)"
    )
    return entries.select("*", "entry.*").drop("entry")


def _has_large_owner(vectors: DataFrame, k: int) -> bool:
    """Return whether any owner has over ``k`` vectors. If not, a per-owner limit is a no-op."""
    return not vectors.groupBy("owner").count().filter(f"count > {k}").isEmpty()


def _prune_dominated_postings(vectors: DataFrame, k: int) -> DataFrame:
    """Keep just enough postings per term and tail to fill a top ``k`` excluding any one owner."""
    group_keys = ["term_id", "tail_hash"]
    order = [desc_rounded("reach"), "key"]
    postings = _build_postings(vectors, "owner")
    if _has_large_owner(vectors, k):
        postings = top_per_group(postings, [*group_keys, "owner"], order, k)
    return top_per_group(postings, group_keys, order, 2 * k).select(
        "key", "position", "term_id", "doc_freq", "reach"
    )


def _limit_duplicate_vectors(content_hashes: DataFrame, k: int) -> DataFrame:
    """Keep just enough duplicates of each vector to fill a top ``k`` excluding any one owner."""
    per_owner = top_per_group(content_hashes, ["content", "owner"], ["key"], k)
    capped = top_per_group(per_owner, ["content"], ["key"], 2 * k)
    return capped.withColumn(
        "repeated", expr("count(*) OVER (PARTITION BY content) > 1")
    )


def _build_neighborhoods(links: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Return each vector's undirected neighbors and the ``size`` nearest, one cell per vector."""
    edges = links.selectExpr("key AS cell", "other_key AS key", "cosine")
    pairs = edges.union(edges.select("key", "cell", "cosine")).groupBy("cell", "key")
    neighbors = materialize(pairs.agg(F.max("cosine").alias("cosine")))
    return neighbors, materialize(
        top_per_group(neighbors, ["cell"], [desc_rounded("cosine"), "key"], size)
    )


class _Matches(NamedTuple):
    """Scored pairs, possibly with duplicates, and an approximate upper bound on the row count."""

    rows: DataFrame
    n_rows: int

    def plus(self, materialized_df: DataFrame) -> "_Matches":
        """Return the union of these matches and those in a materialized DataFrame."""
        return _Matches(
            self.rows.union(materialized_df), self.n_rows + materialized_df.count()
        )


def _keep_top_matches(matches: _Matches, k: int) -> DataFrame:
    # A query has at most k rows per probed tile. Deduplication and ranking share one shuffle.
    by_query = spread(matches.rows, 1 + matches.n_rows // _TASK_MATCHES, "key")
    pairs = by_query.groupBy("key", "other_key")
    deduplicated = pairs.agg(F.max("cosine").alias("cosine"))
    return top_per_group(
        deduplicated, ["key"], [desc_rounded("cosine"), "other_key"], k
    )


@dataclass(frozen=True)
class _TwoPassSearch:
    """Seed and sweep passes. Each assigns narrow postings to tiles before joining their vectors."""

    queries: DataFrame
    targets: DataFrame
    k: int | None
    tile_size: int

    def seed(self, target_postings: DataFrame) -> _Matches:
        """Compute full cosines for a bounded number of likely matches."""
        probes = _build_postings(self.queries).filter(_IS_SEED_TERM)
        members = top_per_group(
            target_postings,
            ["term_id"],
            [desc("reach"), "key"],
            _SEED_POSTINGS_PER_TERM,
        )
        members = materialize(members.select("term_id", "key"))
        sides = (
            side.withColumnRenamed("term_id", "cell") for side in (probes, members)
        )
        return self.whole_cosines(*sides)

    def whole_cosines(self, probes: DataFrame, members: DataFrame) -> _Matches:
        """Return the top full-vector cosines between queries and targets that share a ``cell``."""
        if self.queries is self.targets:
            return self._score_each_other(probes, members)
        return self._score(
            probes.selectExpr("cell", "key", "0 AS position", "0D AS floor"),
            members.selectExpr("cell", "key", "0 AS position"),
        )

    def sweep(self, query_postings: DataFrame, target_postings: DataFrame) -> _Matches:
        """Return tail dot products that meet the lower bound. A pair's maximum is its cosine."""

        def build_cell_sql(reach_sql: str) -> str:
            band_sql = (
                f"least(greatest(floor({reach_sql} * {_N_BANDS}), 0), {_N_BANDS} - 1)"
            )
            return f"term_id * {_MAX_BANDS} + {band_sql}"

        bands_sql = f"explode(sequence({build_cell_sql('needed')}, {build_cell_sql('1')})) AS cell"
        probes = (
            query_postings.withColumn("needed", expr(_MIN_REACH_SQL))
            .filter("needed <= 1")
            .selectExpr(bands_sql, "key", "position", "floor")
        )
        members = target_postings.selectExpr(
            f"{build_cell_sql('reach')} AS cell", "key", "position"
        )
        return self._score(probes, members)

    def _score_each_other(self, probes: DataFrame, members: DataFrame) -> _Matches:
        """Score a self-join, sending a vector to a tile once even if it is probe and member."""
        n_probes = probes.count()
        n_tasks = 1 + n_probes // _TASK_VISITS
        sides = (side.select("cell", "key") for side in (probes, members))
        probes, members = tiles.assign_tiles(*sides, self.tile_size)
        assignments = (
            probes.selectExpr("*", "true AS probing")
            .union(members.selectExpr("*", "false"))
            .transform(spread, n_tasks, "key")
            .groupBy("key", "cell", "piece")
            .agg(
                expr("bool_or(probing) AS probing"),
                expr("bool_or(NOT probing) AS holding"),
            )
            .selectExpr("*", "0 AS position", "0D AS floor")
        )
        kernel = partial(_search_tile, k=self.k)
        tile_rows = _attach_vector_tails(assignments, self.queries)
        matches = tiles.map_tiles(
            tile_rows, kernel, _MATCH_SCHEMA, order=["key"], min_tasks=n_tasks
        )
        return _Matches(matches, n_probes * (self.k or self.tile_size))

    def _score(self, probes: DataFrame, members: DataFrame) -> _Matches:
        probes, members = tiles.assign_tiles(probes, members, self.tile_size)
        # Skewed cells replicate rows on both sides, so count after tile assignment.
        assignments = probes.selectExpr("true AS probing").union(
            members.selectExpr("false")
        )
        n_probes, n_assignments = assignments.selectExpr(
            "count_if(probing)", "count(*)"
        ).first()
        n_tasks = 1 + n_assignments // _TASK_VISITS
        matches = tiles.match_in_tiles(
            _attach_vector_tails(spread(probes, n_tasks, "key"), self.queries),
            _attach_vector_tails(spread(members, n_tasks, "key"), self.targets),
            partial(_top_k_cosines, k=self.k),
            _MATCH_SCHEMA,
            n_tasks,
        )
        return _Matches(matches, n_probes * (self.k or self.tile_size))


def _attach_vector_tails(postings: DataFrame, vectors: DataFrame) -> DataFrame:
    vector_arrays = vectors.selectExpr(
        "key", "owner", "entries.term_id AS term_ids", "entries.weight AS weights"
    )
    tail_columns = {
        name: expr(f"slice({name}, position + 1, size({name}))")
        for name in ("term_ids", "weights")
    }
    return (
        postings.join(vector_arrays, "key").withColumns(tail_columns).drop("position")
    )


def _search_tile(tile: pa.RecordBatch, k: int | None):
    return _top_k_cosines(tile.filter(tile["probing"]), tile.filter(tile["holding"]), k)


def _top_k_cosines(probes: pa.RecordBatch, members: pa.RecordBatch, k: int | None):
    member_entries = _Entries(members)

    def score_batch(batch: pa.RecordBatch):
        cosines = _Entries(batch).dot_products(member_entries)
        lower_bounds = batch["floor"].to_numpy() - _SCORE_TOLERANCE
        candidate_rows = np.flatnonzero(cosines.max(axis=1) >= lower_bounds)
        cosines = cosines[candidate_rows]
        owners = batch["owner"].to_numpy()[candidate_rows, None]
        eligible = (cosines >= lower_bounds[candidate_rows, None]) & (
            owners != members["owner"].to_numpy()
        )
        rows, columns = select_top_k_per_row(cosines.round(TIE_DECIMALS), eligible, k)
        keys = batch["key"].to_numpy()[candidate_rows]
        other_keys = members["key"].to_numpy()
        return keys[rows], other_keys[columns], cosines[rows, columns]

    batch_size = max(
        1, len(probes) * _ENTRIES_PER_STEP // len(probes["weights"].flatten())
    )
    results = [
        score_batch(probes.slice(start, batch_size))
        for start in range(0, len(probes), batch_size)
    ]
    return [np.concatenate(parts) for parts in zip(*results)]


class _Entries:
    """The sparse vectors on one side of a tile, stored as parallel arrays sorted by term."""

    def __init__(self, side: pa.RecordBatch):
        terms, rows = flatten_list_column(side["term_ids"])
        order = np.argsort(terms)
        self.n_rows = len(side)
        self.terms = terms[order]
        self.rows = rows[order]
        self.weights = side["weights"].flatten().to_numpy()[order]

    def dot_products(self, other: "_Entries") -> np.ndarray:
        """Return all pairwise dot products: dense matmul for common terms, sparse for the rest."""
        starts = np.searchsorted(other.terms, self.terms)
        match_counts = np.searchsorted(other.terms, self.terms, side="right") - starts
        pair_counts = np.bincount(starts, match_counts, minlength=len(other.terms) + 1)
        is_dense = (
            pair_counts
            > _DENSE_SHARE * self.n_rows * other.n_rows + self.n_rows + other.n_rows
        )
        dense_terms = other.terms[is_dense[:-1]]

        if dense_terms.size:
            products = self._dense(dense_terms) @ other._dense(dense_terms).T
        else:
            products = np.zeros((self.n_rows, other.n_rows))
        left_indices, right_indices = expand_ranges(
            starts, np.where(is_dense[starts], 0, match_counts)
        )
        flat_indices = (
            self.rows[left_indices] * other.n_rows + other.rows[right_indices]
        )
        np.add.at(
            products.ravel(),
            flat_indices,
            self.weights[left_indices] * other.weights[right_indices],
        )
        return products

    def _dense(self, terms: np.ndarray) -> np.ndarray:
        columns, matched = search_sorted(self.terms, terms)
        matrix = np.zeros((self.n_rows, len(terms)))
        matrix[self.rows[matched], columns[matched]] = self.weights[matched]
        return matrix
