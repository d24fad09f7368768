"""Partitioning of a corpus into numbered blocks that each fit in a task's memory."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from cinelake.llm.corpus import select_id_and_text
from cinelake.sources.storage import with_join_hint, materialize

# Add a fixed per-row overhead so that blocks of empty texts are also bounded in size.
_ROW_BYTES = "(octet_length(text) + 64L)"


class Blocks(NamedTuple):
    """A corpus as ``(doc_id, text, block)`` rows, with its block count and total size in bytes."""

    rows: DataFrame
    n_blocks: int
    n_bytes: int


def partition_into_blocks(docs: DataFrame, block_bytes: int) -> Blocks:
    """Apply :func:`assign_blocks` and repartition so that each block is in a single partition."""
    blocks = assign_blocks(docs, block_bytes)
    return blocks._replace(
        rows=repartition_evenly(blocks.rows, "block", blocks.n_blocks)
    )


def assign_blocks(docs: DataFrame, block_bytes: int) -> Blocks:
    """Assign rows evenly to blocks, deterministically and independently of the cluster.

    ID and text are hashed together, so neither a frequent text nor a frequent ID causes skew. Rows
    whose duplicates alone would overflow a block are counted, then salted and split into chunks.
    """
    hashed_df = select_id_and_text(docs).withColumn("lot", xxhash64("doc_id", "text"))
    key_sizes_df = hashed_df.groupBy("lot").agg(
        expr(f"sum({_ROW_BYTES}) AS n_bytes"),
        expr(f"count(*) > 1 AND sum({_ROW_BYTES}) > {block_bytes} AS floods"),
    )
    n_bytes, has_skew = key_sizes_df.selectExpr(
        "coalesce(sum(n_bytes), 1)", "bool_or(floods)"
    ).first()
    if has_skew:
        hot_keys_df = with_join_hint(
            materialize(key_sizes_df.filter("floods").select("lot"))
        )
        salted_df = _split_repeated_rows(
            hashed_df.join(hot_keys_df, "lot", "semi"), block_bytes // 4
        )
        hashed_df = hashed_df.join(hot_keys_df, "lot", "anti").unionByName(salted_df)
    n_blocks = math.ceil(n_bytes / block_bytes)
    assigned_df = hashed_df.selectExpr(
        "doc_id", "text", f"int(pmod(lot, {n_blocks})) AS block"
    )
    return Blocks(assigned_df, n_blocks, n_bytes)


def repartition_evenly(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Spread numbered groups evenly across partitions; hash partitioning would cause skew."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(shuffle_partitions, n_groups), group_col)


def _split_repeated_rows(duplicates_df: DataFrame, chunk_bytes: int) -> DataFrame:
    return (
        duplicates_df.groupBy("doc_id", "text")
        .count()
        .selectExpr("*", f"greatest({chunk_bytes} DIV {_ROW_BYTES}, 1) AS step")
        .selectExpr("*", "explode(sequence(0L, count - 1, step)) AS dealt")
        .withColumn("lot", xxhash64("doc_id", "text", "dealt"))
        .repartition("lot")
        .selectExpr("*", "explode(sequence(1L, least(step, count - dealt)))")
        .select("doc_id", "text", "lot")
    )
