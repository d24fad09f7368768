"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each document's expected number of copies is ``target / source_size``. The running total of these
values, shifted by one random offset per source, gives each document an interval, and the document
is emitted once for every integer in that interval. Documents are ordered by size, so the number of
words sampled from a source differs from its target by less than its longest document.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from cinelake.functions.sql import double
from cinelake.llm.corpus import (
    get_passthrough_columns,
    number_duplicate_rows,
    row_key,
    text_or_empty,
    wrap_original_row,
)
from cinelake.operators.ordering import number_rows, add_running_totals
from cinelake.sources.storage import materialize

_SIZE_COLUMNS = ("size", "source_size", "target")
RESULT_COLUMNS = (*_SIZE_COLUMNS, "copies")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Fixed-point scale for copy counts, so that sums are exact regardless of summation order.
_PARTS = 1 << 40


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Return ``(source, weight)``, assigning the weights in ``cycle`` round-robin.

    Sources are ordered by code point, nulls last.
    """
    sources = number_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
    weight = f"array({', '.join(map(double, cycle))})[int((place - 1) % {len(cycle)})]"
    return sources.selectExpr("source", f"{weight} AS weight")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``copies`` to each row.

    A budget of ``share`` times the total word count is split across sources by ``weights``. Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed to the
    other sources by weight. A given seed produces the same result on any cluster.

    A null source is treated as its own source. A source with no words or no positive weight has
    target 0, and a null text has size 0. Duplicate rows and rows with a null id are sampled like
    any others. Other columns pass through unless a result column replaces them. Empty input gives
    empty output.
    """
    seeded_hash = xxhash64("doc_id", text_or_empty(), lit(seed))
    key_fields = "lot: bigint, doc_id: bigint, origin: struct<source: string>"
    join_key = row_key(key_fields, seeded_hash, "doc_id", struct("source"))
    size = (
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint").alias("size")
    )
    doc_sizes = materialize(
        docs.groupBy(join_key, size).agg(count("*").alias("repeats"))
    )
    doc_sizes = doc_sizes.withColumn("origin", col("row.origin"))

    sampling_rate = f"least(coalesce(try_divide(target, source_size), 0), {max_copies})"
    sources = _compute_source_targets(doc_sizes, weights, share, max_copies).selectExpr(
        "*",
        f"cast({sampling_rate} * {_PARTS} AS decimal(38)) AS expected",
        f"pmod(xxhash64(origin, {seed}), {_PARTS}) AS shift",
    )
    with_expected = doc_sizes.join(sources, "origin")
    with_totals = add_running_totals(
        with_expected, ["origin"], ["size", "row"], "expected * repeats"
    )
    intervals = with_totals.selectExpr(
        "row", "repeats", "expected", "shift + running_total AS last", *_SIZE_COLUMNS
    )

    aliased_cols, restored_cols = get_passthrough_columns(docs, RESULT_COLUMNS)
    n_copies = f"reached div {_PARTS} - (reached - expected) div {_PARTS}"
    return (
        number_duplicate_rows(
            docs.select(join_key, *aliased_cols).join(intervals, "row"), doc_sizes
        )
        .withColumn("reached", expr("last - (place - 1) * expected"))
        .select(*restored_cols, *_SIZE_COLUMNS, expr(f"int({n_copies}) AS copies"))
    )


def mix_corpus(docs: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as often as ``plan_mix`` specifies."""
    plan = plan_mix(
        wrap_original_row(docs, "doc_id", "text", "source"), weights, **settings
    )
    return plan.selectExpr("original", "explode(array_repeat(0, copies))").select(
        "original.*"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute ``(origin, source_size, target)`` by water-filling, for any number of sources.

    The level, in words per unit of weight, is raised until no further source reaches its cap. Each
    iteration computes three sums over the sources.
    """
    positive_weights = weights.filter("weight > 0").groupBy(
        struct("source").alias("origin")
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(expr("sum(size * repeats) AS source_size"))
        .join(
            positive_weights.agg(expr("double(sum(weight)) AS pull")), "origin", "left"
        )
    )
    cap = f"{max_copies} * source_size"
    level = -1.0
    next_level = 0.0
    while next_level > level:
        level = next_level
        is_capped = f"{double(level)} * pull >= {cap}"
        total_words, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(if({is_capped}, {cap}, 0))",
            f"sum(if({is_capped}, 0, pull))",
        ).first()
        next_level = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
    target = f"least(coalesce({double(level)} * pull, 0), {cap})"
    return sources.selectExpr("origin", "source_size", f"{target} AS target")
