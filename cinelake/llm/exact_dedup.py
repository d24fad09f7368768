"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

The fingerprint of bytes ``b`` is ``sum(b[i] * HASH_BASE**i)`` modulo each of two primes, so
``H(x + y) = H(x) + HASH_BASE**len(x) * H(y)``. Any task can therefore hash any chunk of a large
text and shift the hash by the chunk's offset, and Spark sums the results. Fingerprints only select
candidates; duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from cinelake.llm.corpus import (
    get_passthrough_columns,
    bloom_filter_join,
    number_duplicate_rows,
    row_key,
    text_or_empty,
)
from cinelake.sources.storage import with_join_hint, materialize

HASH_BASE = 1_000_003
# The two largest primes below 2**31.
HASH_PRIMES = (2_147_483_647, 2_147_483_629)
RESULT_COLUMNS = ("keep_id", "group_size", "kept")

# Up to this size, the dot product of a chunk's bytes and their powers cannot overflow int64.
_MAX_CHUNK_BYTES = 1 << 24


def mark_duplicates(
    docs: DataFrame, chunk_bytes: int = 1 << 16, primes: Sequence[int] = HASH_PRIMES
) -> DataFrame:
    """Add ``keep_id`` (the largest id with identical text), ``group_size`` and a ``kept`` flag.

    Exactly one row per distinct text is kept, even if the whole row is duplicated. Null and empty
    texts are treated as equal. A row with a null id is kept only if none of its duplicates has an
    id. Other columns pass through unless a result column replaces them. Empty input gives empty
    output.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must lie between 1 and {_MAX_CHUNK_BYTES}")
    bodies = docs.select(_row_key(), text_or_empty().cast("binary").alias("body"))
    candidates = _find_duplicate_groups(
        materialize(compute_fingerprints(bodies, chunk_bytes, primes)), ["fingerprint"]
    )
    candidate_bodies = bloom_filter_join(
        bodies, candidates.select("row", "fingerprint"), "row"
    )
    duplicates = _verify_duplicates(
        candidates, _split_into_chunks(candidate_bodies, chunk_bytes)
    )

    aliased_cols, restored_cols = get_passthrough_columns(docs, RESULT_COLUMNS)
    rows = docs.select(_row_key(), *aliased_cols)
    keep_id = coalesce("keep_id", "row.doc_id")
    duplicate_lookup = with_join_hint(
        duplicates.select("row", "repeats", "keep_id", "group_size")
    )
    return number_duplicate_rows(
        rows.join(duplicate_lookup, "row", "left"), duplicates
    ).select(
        *restored_cols,
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id.eqNullSafe(col("row.doc_id")) & (col("place") == 1)).alias("kept"),
    )


def compute_fingerprints(
    bodies: DataFrame, chunk_bytes: int, primes: Sequence[int] = HASH_PRIMES
) -> DataFrame:
    """Compute ``(row, repeats, fingerprint)`` from ``(row, body)``.

    A fingerprint is the byte length followed by one hash per prime. Chunks of long bodies are
    repartitioned across the cluster; short bodies are hashed without a shuffle.
    """
    term_columns = [f"term_{i}" for i in range(len(primes))]

    def hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = np.stack([_modular_powers(prime, chunk_bytes) for prime in primes])
        for batch in batches:
            chunks = (
                np.frombuffer(chunk.as_py(), np.uint8) for chunk in batch["chunk"]
            )
            hashes = (
                np.array([powers[:, : len(chunk)] @ chunk for chunk in chunks]) % primes
            )
            offsets, offset_indices = np.unique(
                batch["offset"].to_numpy(), return_inverse=True
            )
            shifts = np.array(
                [
                    [pow(HASH_BASE, int(offset), prime) for prime in primes]
                    for offset in offsets
                ]
            )
            shifted_hashes = dict(
                zip(term_columns, (hashes * shifts[offset_indices] % primes).T)
            )
            passthrough = {name: batch[name] for name in ("row", "n_bytes", "offset")}
            yield pa.record_batch(passthrough | shifted_hashes)

    is_long = length("body") > chunk_bytes
    long_body_chunks = _split_into_chunks(
        bodies.filter(is_long), chunk_bytes
    ).repartition("row", "offset")
    chunks = _split_into_chunks(bodies.filter(~is_long), chunk_bytes).unionByName(
        long_body_chunks
    )
    schema = (
        chunks.drop("chunk")
        .withColumns(dict.fromkeys(term_columns, expr("bigint(0)")))
        .schema
    )
    repeats = "count_if(offset = 0)"
    hash_sums = (
        f"sum(decimal({term})) div {repeats} % {prime}"
        for term, prime in zip(term_columns, primes)
    )
    return (
        chunks.mapInArrow(hash_chunks, schema)
        .groupBy("row", "n_bytes")
        .agg(
            expr(repeats).alias("repeats"),
            expr(f"array(n_bytes, {', '.join(hash_sums)})").alias("fingerprint"),
        )
        .drop("n_bytes")
    )


def _row_key() -> Column:
    """Build a row key from ``doc_id`` and a text hash, since ids may be null or non-unique."""
    return row_key(
        "doc_id: bigint, variant: bigint", "doc_id", xxhash64(text_or_empty())
    )


def _modular_powers(prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(HASH_BASE, len(powers), prime) % prime)
    return powers[:count]


def _split_into_chunks(bodies: DataFrame, chunk_bytes: int) -> DataFrame:
    offsets = (
        f"explode(sequence(0, greatest(length(body) - 1, 0), {chunk_bytes})) AS offset"
    )
    exploded = bodies.selectExpr("*", "length(body) AS n_bytes", offsets)
    return exploded.withColumn(
        "chunk", expr(f"substr(body, offset + 1, {chunk_bytes})")
    ).drop("body")


def _find_duplicate_groups(rows: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return a materialized table's rows with duplicate keys, adding ``keep_id`` and group size."""
    groups = rows.groupBy(*key_columns).agg(
        F.max("row.doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")
    )
    return materialize(
        rows.join(materialize(groups.filter("group_size > 1")), key_columns)
    )


def _verify_duplicates(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compare the chunks of rows with equal fingerprints and split groups with hash collisions.

    Chunks are deduplicated map-side before the shuffle, so a text with millions of copies does not
    end up in a single task.
    """
    chunk_key = ["fingerprint", "offset"]
    variant_counts = (
        chunks.select(*chunk_key, "chunk").distinct().groupBy(*chunk_key).count()
    )
    collisions = materialize(variant_counts.filter("count > 1").select(*chunk_key))
    if collisions.isEmpty():
        return candidates
    colliding_chunks = materialize(chunks.join(with_join_hint(collisions), chunk_key))
    variant_ids = materialize(
        colliding_chunks.groupBy(*chunk_key, "chunk").agg(F.max("row").alias("side"))
    )
    row_variants = (
        colliding_chunks.join(variant_ids, [*chunk_key, "chunk"])
        .groupBy("row")
        .agg(sort_array(collect_set(struct("offset", "side"))).alias("reading"))
    )
    disambiguated = candidates.join(row_variants, "row", "left").select(
        "row", "repeats", "fingerprint", coalesce("reading", array()).alias("reading")
    )
    return _find_duplicate_groups(
        materialize(disambiguated), ["fingerprint", "reading"]
    )
