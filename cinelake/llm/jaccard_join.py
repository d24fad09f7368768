"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Identical texts are deduplicated into one *node* with a MinHash signature.
2. Nodes that match in a band share an LSH bucket, and buckets are split into bounded-size tiles.
3. Within a tile, signatures are compared one band at a time. A pair is pruned as soon as the
   posterior probability that it reaches the threshold falls below the tolerance.
4. Texts are joined in only for the nodes of the remaining pairs, and each pair is verified
   exactly.
5. Each tile emits link counts and a spanning forest instead of pairs, and the forests are merged.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from cinelake.llm.arrays import split_text_batches
from cinelake.llm.connected import find_connected_components
from cinelake.llm.corpus import (
    select_id_and_text,
    bloom_filter_join,
    number_duplicate_rows,
    row_key,
    text_or_empty,
)
from cinelake.llm.crowded_buckets import BUCKET_KEY, split_skewed_buckets
from cinelake.llm.jaccard_tiles import LINK_SCHEMA, TILE_KEY, keep_promising, verify
from cinelake.llm.minhash import JoinSettings, compute_signatures
from cinelake.sources.storage import with_join_hint, materialize

_SLICE_BYTES = 1 << 20


def jaccard_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, class_id, class_size, n_links)`` for every row.

    ``n_links`` counts the other rows whose similarity to this one reaches the threshold, including
    exact duplicates. A class is a connected component of linked rows, identified by its smallest
    id. Words are compared without normalization.

    A text shorter than a shingle counts as one shingle, so it is linked to texts with the same
    words; null, empty and blank texts are linked to each other. Repeated rows count as duplicates.
    A class with only null ids has a null ``class_id``. Other columns are ignored. Empty input gives
    empty output.
    """
    texts = materialize(_assign_component_roots(docs, settings))
    classes = texts.groupBy("root").agg(
        F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    rows = docs.select("doc_id", _text_digest()).join(
        texts.join(materialize(classes), "root"), "digest"
    )
    return rows.select("doc_id", "class_id", "class_size", "n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per :func:`jaccard_classes` class."""
    first_by_id = expr(
        "min(struct(isnull(first_id), first_id, digest, copies)) AS first"
    )
    representatives = (
        _assign_component_roots(docs, settings)
        .groupBy("root")
        .agg(first_by_id)
        .select("first.*")
    )
    keys_to_keep = materialize(
        representatives.selectExpr(
            "struct(digest, first_id AS doc_id) AS row", "copies AS repeats"
        )
    )
    join_key = row_key("digest: binary, doc_id: bigint", _text_digest(), "doc_id")
    matched = docs.select(join_key, struct("*").alias("doc")).join(
        with_join_hint(keys_to_keep), "row"
    )
    return (
        number_duplicate_rows(matched, keys_to_keep).filter("place = 1").select("doc.*")
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _assign_component_roots(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each distinct text's ``n_links`` and the ``root`` of its connected component."""
    texts = select_id_and_text(docs).select("*", _text_digest())
    nodes = _build_nodes(texts, settings)
    links = _find_links(nodes, texts, settings)
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("gained"))
    return (
        nodes.join(link_counts, "node", "left")
        .join(find_connected_components(links), "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "copies",
            "copies - 1 + coalesce(gained, 0) AS n_links",
            "coalesce(root, node) AS root",
        )
    )


def _build_nodes(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build one node per distinct text. ``weight`` is the space it takes up in a block."""

    def add_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            bands = compute_signatures(batch["text"], settings).ravel()
            column = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * settings.n_bands, bands
            )
            yield batch.drop_columns("text").append_column("signature", column)

    min_weight = settings.block_bytes // settings.block_rows
    max_weight = settings.block_bytes // 2
    weight = (
        f"greatest(least(octet_length(text), {max_weight}), {min_weight}, 1) AS weight"
    )
    schema = "doc_id bigint, digest binary, weight int, signature array<bigint>"
    return materialize(
        texts.selectExpr("doc_id", "digest", weight, "text")
        .mapInArrow(add_signatures, schema)
        .groupBy("digest", "weight", "signature")
        .agg(count("*").alias("copies"), F.min("doc_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_links(
    nodes: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return ``(node, n_links, other)``: partial counts to sum per node, and spanning edges."""
    bands = nodes.selectExpr("node", "weight", "posexplode(signature) AS (band, key)")
    buckets = bands.groupBy(*BUCKET_KEY).agg(
        F.sum("weight").alias("load"), count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter("n > 1").drop("n"))
    members = materialize(bands.join(with_join_hint(shared_buckets), BUCKET_KEY))
    candidate_nodes = materialize(nodes.join(members.select("node").distinct(), "node"))
    candidate_texts = bloom_filter_join(
        texts, candidate_nodes.select("digest", "node"), "digest"
    )
    candidate_texts = materialize(candidate_texts.select("node", "text").distinct())

    is_skewed = col("load") > settings.block_bytes
    single_block_cols = dict.fromkeys(("low_block", "high_block", "block"), expr("0L"))
    assignment_cols = [*TILE_KEY, "block", "node"]
    assignments = (
        members.filter(~is_skewed)
        .withColumns(single_block_cols)
        .select(assignment_cols)
    )
    cliques = candidate_nodes.selectExpr("node", "node AS clique").limit(0)
    if not members.filter(is_skewed).isEmpty():
        skewed_assignments, cliques = split_skewed_buckets(
            members.filter(is_skewed), candidate_texts, settings
        )
        assignments = assignments.unionByName(
            skewed_assignments.select(assignment_cols)
        )

    # Nodes outside any clique get a unique negative clique id.
    node_attributes = candidate_nodes.join(cliques, "node", "left").selectExpr(
        "node", "copies", "signature", "coalesce(clique, -1 - node) AS clique"
    )
    tiles = _partition_by_tile(assignments.join(node_attributes.hint("merge"), "node"))
    pruned_tiles = tiles.mapInArrow(
        partial(keep_promising, settings=settings), tiles.schema
    )
    with_texts = _partition_by_tile(
        pruned_tiles.join(with_join_hint(candidate_texts), "node")
    )
    verified = with_texts.mapInArrow(partial(verify, settings=settings), LINK_SCHEMA)
    return materialize(
        verified.unionByName(_clique_links(cliques.join(candidate_nodes, "node")))
    )


def _partition_by_tile(assignments: DataFrame) -> DataFrame:
    return assignments.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "block")


def _clique_links(members: DataFrame) -> DataFrame:
    """Link each clique member to all documents of the other members."""
    totals = materialize(members.groupBy("clique").agg(F.sum("copies").alias("total")))
    return members.join(totals, "clique").selectExpr(
        "node", "total - copies AS n_links", "clique AS other"
    )
