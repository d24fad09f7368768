"""Exact blockwise ridge regressions of one side's ratings on the other side's factors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinelake.operators.rating_blocks import (
    RatingBlock,
    BlockMessage,
    RatingBlocks,
    BlockSlice,
)
from cinelake.operators.tiles import (
    matrix_to_list_column,
    list_column_to_matrix,
    find_group_boundaries,
    rebatch_by_keys,
)
from cinelake.sources.storage import materialize

_MODEL_SCHEMA = "id bigint, n_ratings bigint, bias double, features array<float>"
_VALUES_PER_BATCH = 1 << 20
# Ridge penalty for factors that are fitted while the other side is held fixed.
_FOLD_IN_PENALTY = 2.0


@dataclass(frozen=True)
class Regression:
    """Base class for per-id regressions. An id's ``profile`` starts with ``(n_ratings, bias)``."""

    global_mean: float
    n_factors: int
    penalty: float

    def terms(
        self, block: BlockSlice, members: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Return each member's design matrix, augmented with the target, with one row per entry."""
        raise NotImplementedError

    def solve(self, profiles: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Solve the normal equations in ``sums`` and return ``(n_ratings, bias, *factors)``."""
        raise NotImplementedError

    def sums(
        self, block: BlockSlice, members: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Return the Gram matrix of each member's terms, accumulated in chunks of bounded size."""
        chunk_size = max(1, _VALUES_PER_BATCH // self.n_factors)
        chunks = np.split(
            entries, range(chunk_size, entries.shape[1], chunk_size), axis=1
        )
        chunk_terms = (self.terms(block, members, chunk) for chunk in chunks)
        return sum(terms.mT @ terms for terms in chunk_terms)

    def fit(
        self, block: BlockSlice, members: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Fit a batch of members that have the same number of entries."""
        return self.solve(
            block.own("profile")[members], self.sums(block, members, entries)
        )

    def batches(self, block: BlockSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of members of equal degree, each with a matrix of their entry indices."""
        degrees = block.entries.degrees
        order = np.argsort(degrees, kind="stable")
        for degree_group in np.split(
            order, np.flatnonzero(np.diff(degrees[order])) + 1
        ):
            degree = degrees[degree_group[0]]
            batch_size = max(
                1, _VALUES_PER_BATCH // (max(degree, self.n_factors) * self.n_factors)
            )
            for members in np.split(
                degree_group, range(batch_size, len(degree_group), batch_size)
            ):
                yield members, block.starts[members, None] + np.arange(degree)

    def fit_block(
        self, block: RatingBlock, unsolved: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each member's ``(n_ratings, bias)`` and factors, plus the unsolved Gram matrices.

        Members selected by the ``unsolved`` mask get zeros instead of a solution.
        """
        needs_sums = unsolved.copy()
        guest_sums = list(block.guest_sums())
        for members, _ in guest_sums:
            needs_sums[members] = True
        sum_indices = needs_sums.cumsum(dtype=np.int32) - 1
        width = self.n_factors + 2
        sums, (rows, columns) = np.zeros(
            (needs_sums.sum(), width, width)
        ), np.triu_indices(width)
        for members, triangles in guest_sums:
            sums[sum_indices[members, None], rows, columns] += triangles
        sums[:, columns, rows] = sums[:, rows, columns]

        profiles = np.zeros((len(block.ids), 2))
        factors = np.zeros((len(block.ids), self.n_factors), np.float32)

        def store_solutions(members: np.ndarray, solutions: np.ndarray) -> None:
            profiles[members], factors[members] = solutions[:, :2], solutions[:, 2:]

        for block_slice in block.slices():
            for batch, entries in self.batches(block_slice):
                members = block_slice.members[batch]
                deferred = needs_sums[members]
                if not deferred.all():
                    store_solutions(
                        members[~deferred],
                        self.fit(block_slice, batch[~deferred], entries[~deferred]),
                    )
                if deferred.any():
                    sums[sum_indices[members[deferred]]] += self.sums(
                        block_slice, batch[deferred], entries[deferred]
                    )
        if len(guest_members := np.flatnonzero(needs_sums & ~unsolved)):
            store_solutions(
                guest_members,
                self.solve(
                    block.own("profile")[guest_members],
                    sums[sum_indices[guest_members]],
                ),
            )
        return profiles, factors, sums[sum_indices[unsolved]]


@dataclass(frozen=True)
class ALSHalfStep(Regression):
    """Fit factors to the bias residuals. As in MLlib, the penalty scales with the number of pairs.

    The profiles of both sides end with the bias. Residuals are rounded to ``precision``, or to
    ``next_precision`` in the Gram matrices that are precomputed for the next half step.
    """

    precision: type = np.float64
    next_precision: type = np.float64

    def terms(
        self, block: BlockSlice, members: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Return the other side's ``features``, the residual and a constant 1 to count pairs."""
        columns = block.entries.columns[entries]
        biases = (
            block.own("profile")[members, -1:] + block.other("profile")[columns, -1]
        )
        residuals = block.entries.means[entries] - self.global_mean - biases
        terms = np.ones((*entries.shape, self.n_factors + 2))
        terms[..., :-2] = block.other("features").take(columns, axis=0)
        terms[..., -2] = residuals.astype(self.precision)
        return terms

    def solve(self, profiles: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Solve for the factors and append them to each profile."""
        ridge = self.penalty * sums[:, -1:, -1:] * np.eye(self.n_factors)
        factors = np.linalg.solve(sums[:, :-2, :-2] + ridge, sums[:, :-2, -2:-1])
        return np.hstack([profiles, factors[..., 0]])

    def fit(
        self, block: BlockSlice, members: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Fit a batch, using the equivalent dual form when there are fewer pairs than factors."""
        degree = entries.shape[1]
        if degree >= self.n_factors:
            return super().fit(block, members, entries)
        terms = self.terms(block, members, entries)
        features = terms[..., :-2]
        ridge = self.penalty * degree * np.eye(degree)
        factors = features.mT @ np.linalg.solve(
            features @ features.mT + ridge, terms[..., -2:-1]
        )
        return np.hstack([block.own("profile")[members], factors[..., 0]])

    def factors(self, block: RatingBlock) -> np.ndarray:
        """Return the factors of every member, fitting each shard independently."""
        return self.fit_block(block, unsolved=np.zeros(len(block.ids), bool))[1]

    def keep(self, block: RatingBlock) -> list[BlockMessage]:
        """Fit the members and emit one copy of their factors, for :meth:`send` to resume from."""
        return [block.keep("features", self.factors(block))]

    def pass_on(self, block: RatingBlock) -> Iterator[BlockMessage]:
        """Fit the members and send the factors to the other side."""
        block.hold("features", self.factors(block))
        return self.send(block)

    def send(self, block: RatingBlock) -> Iterator[BlockMessage]:
        """Yield the next half step's inputs: member factors and any pre-aggregated guest sums."""
        yield from block.send("features", block.own("features"))
        yield from block.send_guest_sums(
            replace(self, precision=self.next_precision).triangles
        )

    def triangles(self, guest_slice: BlockSlice) -> np.ndarray:
        """Return the upper triangle of each member's symmetric Gram matrix."""
        rows, columns = np.triu_indices(self.n_factors + 2)
        triangles = np.empty((len(guest_slice.members), len(rows)))
        for members, entries in self.batches(guest_slice):
            triangles[members] = self.sums(guest_slice, members, entries)[
                :, rows, columns
            ]
        return triangles


@dataclass(frozen=True)
class FoldIn(Regression):
    """Update the bias and factors at the end of each profile. ``penalty`` applies to the bias."""

    def terms(
        self, block: BlockSlice, members: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Return the intercept, other side's factors and target, weighted by the rating count."""
        other_profiles = block.other("profile")[block.entries.columns[entries]]
        terms = np.ones_like(other_profiles)
        terms[..., 1:-1] = other_profiles[..., 2:]
        terms[..., -1] = (
            block.entries.means[entries] - self.global_mean - other_profiles[..., 1]
        )
        return (
            terms * np.sqrt(block.entries.counts[entries], dtype=np.float64)[..., None]
        )

    def solve(self, profiles: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return the updated profiles, regularized toward their previous values."""
        gram = sums[:, :-1, :-1]
        target = sums[:, :-1, -1]
        n_new = sums[:, 0, 0].round()
        n_prior, prior = profiles[:, 0], profiles[:, 1:]
        # Assume that each earlier rating was as informative as the average new one.
        information = gram.diagonal(axis1=1, axis2=2)[:, 1:].mean(axis=1) / n_new
        penalty = np.empty_like(prior)
        penalty[:, 0] = self.penalty + n_prior
        penalty[:, 1:] = (_FOLD_IN_PENALTY + n_prior * information)[:, None]
        regularized_gram = gram + penalty[:, :, None] * np.eye(prior.shape[1])
        updated = np.linalg.solve(
            regularized_gram, (target + penalty * prior)[:, :, None]
        )[:, :, 0]
        return np.column_stack([n_prior + n_new, updated])


def solve_side(
    blocks: RatingBlocks, side: str, messages: DataFrame, regression: Regression
) -> DataFrame:
    """Solve each id's regression exactly and materialize ``(id, n_ratings, bias, features)``.

    If an id is sharded, the normal equations of its shards are summed before they are solved.
    """

    def build_model_table(
        ids: np.ndarray, profiles: np.ndarray, factors: np.ndarray
    ) -> pa.Table:
        features = matrix_to_list_column(factors.astype(np.float32, copy=False))
        columns = [
            ids,
            profiles[:, 0].astype(np.int64),
            profiles[:, 1].copy(),
            features,
        ]
        return pa.table(columns, ["id", "n_ratings", "bias", "features"])

    def solve_block(block: RatingBlock) -> pa.Table:
        is_sharded = block.shards > 0
        profiles, factors, sums = regression.fit_block(block, unsolved=is_sharded)
        shard_columns = {
            "id": block.ids[is_sharded],
            "profile": matrix_to_list_column(block.own("profile")[is_sharded]),
            "sums": matrix_to_list_column(sums.reshape(len(sums), sums.shape[1] ** 2)),
        }
        tables = [
            build_model_table(block.ids, profiles, factors).filter(~is_sharded),
            pa.table(shard_columns),
        ]
        return pa.concat_tables(tables, promote_options="default").combine_chunks()

    def merge_and_solve_shards(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_keys(batches, ["id"]):
            starts = find_group_boundaries(batch, ["id"])[:-1]
            sums = np.add.reduceat(list_column_to_matrix(batch["sums"]), starts)
            sums = sums.reshape(len(sums), round(sums.shape[1] ** 0.5), -1)
            solutions = regression.solve(
                list_column_to_matrix(batch["profile"])[starts], sums
            )
            ids = batch["id"].to_numpy()[starts]
            yield from build_model_table(
                ids, solutions[:, :2], solutions[:, 2:]
            ).to_batches()

    schema = f"{_MODEL_SCHEMA}, profile array<double>, sums array<double>"
    block_results = materialize(blocks.rows(side, messages, solve_block, schema))
    model_df = block_results.drop("profile", "sums")
    if side not in blocks.shards.busy:
        return model_df
    shards_df = (
        block_results.filter("n_ratings IS NULL")
        .repartition("id")
        .sortWithinPartitions("id")
    )
    merged_df = materialize(shards_df.mapInArrow(merge_and_solve_shards, _MODEL_SCHEMA))
    return model_df.filter("n_ratings IS NOT NULL").union(merged_df)
