"""Skew handling for MinHash buckets that are too large for one task, without losing any links.

Skew has two common causes, each with an exact linear-time fix. Texts that only share a passage have
too many unique shingles to reach the threshold and are filtered out. Near-duplicates lie close to a
central text, so by the triangle inequality they are all linked and form a clique whose pairs need
no verification. The remaining texts are split into blocks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    expr,
    greatest,
    least,
    size,
)

from cinelake.llm.arrays import lengths_to_offsets, split_text_batches
from cinelake.llm.minhash import JoinSettings, hash_shingles
from cinelake.sources.storage import materialize

BUCKET_KEY = ["band", "key"]


def split_skewed_buckets(
    members: DataFrame, texts: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the tile assignments for skewed buckets, and ``(node, clique)`` for clique members.

    ``members`` has columns ``(band, key, node, weight, load)`` and ``texts`` has ``(node, text)``.
    A clique's id is the node of its central text, to which all of its members are linked.
    """
    centrality = members.groupBy("node").agg(F.sum("load").alias("centrality"))
    shingle_sets = materialize(
        _build_shingle_sets(texts.join(centrality, "node"), settings)
    )
    members = materialize(
        members.join(_filter_by_shingle_overlap(shingle_sets, settings), "node")
    )
    cliques = materialize(_assign_cliques(members, shingle_sets, settings))
    return _assign_tiles(members.join(cliques, "node", "left"), settings), cliques


def _build_shingle_sets(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    def add_distinct_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, settings.block_bytes):
            hashes, offsets = hash_shingles(batch["text"], settings.shingle_words)
            shingle_sets = [
                np.unique(text_hashes)
                for text_hashes in np.split(hashes.view(np.int64), offsets[1:-1])
            ]
            column = pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, shingle_sets))),
                np.concatenate(shingle_sets),
            )
            yield batch.drop_columns("text").append_column("shingles", column)

    schema = "node bigint, centrality bigint, shingles array<bigint>"
    return texts.select("node", "centrality", "text").mapInArrow(
        add_distinct_shingles, schema
    )


def _filter_by_shingle_overlap(
    shingle_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Keep texts that share enough shingles with the other texts in skewed buckets to be linked."""
    unshared_counts = (
        shingle_sets.selectExpr("node", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .groupBy("node")
        .agg(count("*").alias("n_private"))
    )
    shingle_counts = shingle_sets.selectExpr(
        "node", "centrality", "size(shingles) AS n"
    ).join(unshared_counts, "node", "left")
    has_enough_overlap = settings.reached(expr("n - coalesce(n_private, 0)"), col("n"))
    return shingle_counts.filter(has_enough_overlap).select("node", "centrality")


def _assign_cliques(
    members: DataFrame, shingle_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign each text to the clique of the most central text in its buckets.

    A text is assigned only if it is within half the maximum Jaccard distance of that centre.
    """
    centres = members.groupBy(*BUCKET_KEY).agg(
        expr("max(struct(centrality, node)) AS centre")
    )
    centres_by_node = members.join(materialize(centres), BUCKET_KEY).groupBy("node")
    candidates = centres_by_node.agg(expr("max(centre).node AS clique")).join(
        shingle_sets, "node"
    )
    pairs = candidates.join(
        shingle_sets.selectExpr("node AS clique", "shingles AS central"), "clique"
    )
    n_shared = size(array_intersect("shingles", "central"))
    clique_settings = replace(settings, threshold=(1 + settings.threshold) / 2)
    is_close = clique_settings.reached(
        n_shared, size("shingles") + size("central") - n_shared
    )
    return pairs.filter(is_close).select("node", "clique")


def _assign_tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Split each bucket into blocks and assign its members to tiles (pairs of blocks).

    A bucket's largest clique gets dedicated blocks, which are paired only with blocks outside it.
    """
    n_blocks_template = f"ceil({{}} / {settings.block_bytes})"
    largest_clique_load = "coalesce(max(if(clique IS NULL, NULL, load)), 0)"
    layouts = (
        members.groupBy(*BUCKET_KEY, "clique")
        .agg(F.sum("weight").alias("load"))
        .groupBy(*BUCKET_KEY)
        .agg(
            expr("max_by(clique, if(clique IS NULL, NULL, load)) AS largest"),
            expr(n_blocks_template.format(largest_clique_load)).alias("n_inner"),
            expr(
                n_blocks_template.format(f"(sum(load) - {largest_clique_load})")
            ).alias("n_outer"),
        )
    )
    inner_block = "n_outer + pmod(xxhash64(node), n_inner)"
    outer_block = "pmod(xxhash64(node), n_outer)"
    n_paired_blocks = "if(clique = largest, n_outer, n_outer + n_inner)"
    return (
        members.join(materialize(layouts.filter("n_outer > 0")), BUCKET_KEY)
        .withColumn(
            "block", expr(f"if(clique = largest, {inner_block}, {outer_block})")
        )
        .withColumn("met", expr(f"explode(sequence(0, {n_paired_blocks} - 1))"))
        .withColumns(
            {"low_block": least("block", "met"), "high_block": greatest("block", "met")}
        )
    )
