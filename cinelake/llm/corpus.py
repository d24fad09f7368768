"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from cinelake.llm.arrays import split_text_batches
from cinelake.operators.ordering import number_rows_per_group
from cinelake.sources.storage import materialize, release
from cinelake.sources.tables import table_path

_MAX_FILTER_WORDS = 1 << 21


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``pages`` table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def get_passthrough_columns(
    docs: DataFrame, result_columns: Iterable[str]
) -> tuple[list[Column], list[Column]]:
    """Return the passthrough columns under temporary aliases, and expressions to restore them.

    The aliases prevent name collisions. Columns named in ``result_columns`` are excluded.
    """
    excluded = {name.lower() for name in result_columns}
    alias_to_name = {
        f"_carried_{i}": name
        for i, name in enumerate(docs.columns)
        if name.lower() not in excluded
    }
    aliased_cols = [
        col(f"`{name.replace('`', '``')}`").alias(alias)
        for alias, name in alias_to_name.items()
    ]
    return aliased_cols, [
        col(alias).alias(name) for alias, name in alias_to_name.items()
    ]


def wrap_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as an ``original`` struct, safe from overwrites."""
    return docs.select(*columns, struct("*").alias("original"))


def with_text_results(
    docs: DataFrame,
    compute: Callable[[pa.Array], dict[str, np.ndarray]],
    schema: str,
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Add or replace the columns in ``schema``, computed on ``slice_bytes`` of text at a time.

    Only the text column is sent from the JVM to the Python workers.
    """
    result_schema = StructType.fromDDL(schema)

    def compute_results(texts: pa.Array) -> pa.Array:
        text_batches = split_text_batches(
            [pa.record_batch({"text": texts})], slice_bytes
        )
        result_batches = [
            pa.record_batch(compute(batch["text"])) for batch in text_batches
        ]
        return pa.concat_batches(result_batches).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a downstream filter.
    results = arrow_udf(compute_results, result_schema).asNondeterministic()(
        text_or_empty()
    )
    aliased_cols, restored_cols = get_passthrough_columns(docs, result_schema.names)
    return docs.select(*aliased_cols, results.alias("found")).select(
        *restored_cols, "found.*"
    )


def row_key(fields: str, *columns: Column | str) -> Column:
    """Build a struct key named ``row`` that identifies a row across scans.

    The key is cast to the exact type it has once materialized; otherwise a join on it would add an
    implicit cast to one side.
    """
    return struct(*columns).cast(f"struct<{fields}>").alias("row")


def number_duplicate_rows(rows: DataFrame, counted: DataFrame) -> DataFrame:
    """Add a 1-based row number, ``place``, among rows with the same :func:`row_key`.

    The ``repeats`` column of ``rows`` must come from the materialized table ``counted``. Only rows
    with ``repeats > 1`` are shuffled. They are numbered in chunks to avoid skew, so even a row that
    makes up a third of the corpus does not end up in a single task.
    """
    is_duplicate = expr("repeats IS NOT NULL AND repeats > 1")
    default_numbered = rows.withColumn("place", expr("1L"))
    if counted.filter(is_duplicate).count() == 0:
        return default_numbered
    unique_id = monotonically_increasing_id()
    duplicates = materialize(rows.filter(is_duplicate).withColumn("_serial", unique_id))
    numbered = number_rows_per_group(duplicates, ["row"], ["_serial"]).drop("_serial")
    release(duplicates)
    return default_numbered.filter(~is_duplicate).unionByName(numbered)


def bloom_filter_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join large rows with a materialized table, dropping most non-matches pre-shuffle.

    A Bloom filter of the ``lookup`` keys is broadcast first. Its size is capped, so beyond a few
    tens of millions of keys it saturates and this degrades to a plain shuffle join.
    """
    n_words = min(1 + lookup.count() // 4, _MAX_FILTER_WORDS)
    word_index = expr(f"pmod(shiftright(xxhash64({key}), 18), {n_words})").alias(
        "_word"
    )
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = lookup.groupBy(word_index).agg(expr(f"bit_or({bit_mask}) AS _bits"))
    candidates = (
        rows.select("*", word_index)
        .join(broadcast(bloom_filter), "_word")
        .filter(f"({bit_mask}) & ~_bits = 0")
    )
    return candidates.select(rows.columns).join(lookup.hint("merge"), key)


def sample_labels(labels: DataFrame, column: str, max_rows_per_label: int) -> DataFrame:
    """Return a deterministic ``(doc_id, label)`` sample, stratified by the 0/1 label in ``column``.

    Rows without an id or label are ignored. A document with both labels is treated as a 1.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(column).isin(0, 1))
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.max(column).cast("int").alias("label")
    )
    shuffled = deduplicated.orderBy(xxhash64("doc_id"), "doc_id")
    negatives, positives = (
        shuffled.filter(f"label = {value}").limit(max_rows_per_label)
        for value in (0, 1)
    )
    return negatives.union(positives)
