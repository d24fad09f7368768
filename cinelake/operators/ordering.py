"""Row numbering and running totals that avoid shuffling a whole table or group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from cinelake.sources.storage import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row position in this many low bits, and the partition id
# in the bits above them.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order: SortOrder, output_column: str = "place"
) -> DataFrame:
    """Add a 1-based bigint row number, sorted by ``order``.

    Rows are numbered within each partition of a distributed sort. Only the partition sizes are
    collected to the driver, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({output_column}, {_POSITION_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_sql = f"array({', '.join(map(str, offsets))})[{partition_id}]"
    return sorted_df.withColumn(
        output_column, expr(f"{offset_sql} + {output_column} % {1 << _POSITION_BITS}")
    )


def add_running_totals(
    df: DataFrame, group_by: Sequence[str], order: SortOrder, weight: str
) -> DataFrame:
    """Add each group's cumulative (``running_total``) and total (``group_total``) ``weight``.

    The running total includes the current row. Range partitioning splits a large group across
    partitions that are summed separately, so the only window over a whole group sees one row per
    partition. The ``group_by`` columns must not be null.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order).withColumn(
            "_slab", spark_partition_id()
        )
    )
    group_by_sql = ", ".join(group_by)
    offsets = (
        partitioned_df.groupBy(*group_by, "_slab")
        .agg(expr(f"sum({weight}) AS weight"))
        .selectExpr(
            *group_by,
            "_slab",
            f"sum(weight) OVER (PARTITION BY {group_by_sql} ORDER BY _slab) - weight AS _offset",
            f"sum(weight) OVER (PARTITION BY {group_by_sql}) AS group_total",
        )
    )
    partition_window = Window.partitionBy(*group_by, "_slab").orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned_df.join(offsets, [*group_by, "_slab"])
        .withColumn(
            "running_total",
            expr(f"sum({weight})").over(running_window) + col("_offset"),
        )
        .drop("_slab", "_offset")
    )


def number_rows_per_group(
    df: DataFrame, group_by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add ``place``, a 1-based bigint row number within each group. Scales to skewed groups."""
    numbered_df = add_running_totals(df, group_by, order, weight="1")
    return numbered_df.withColumnRenamed("running_total", "place").drop("group_total")


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order: SortOrder,
    k: int,
    output_column: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based int row number.

    Spark also applies the limit on the map side, so each task shuffles at most ``k`` rows per
    group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return df.withColumn(output_column, row_number).filter(f"{output_column} <= {k}")


def cyclic_successors(df: DataFrame, key: str) -> DataFrame:
    """Pair each value of a unique ``key`` with its ``successor``, wrapping from last to first."""
    numbered_df = number_rows(df.select(key), [key])
    successors = numbered_df.selectExpr("place - 1 AS place", f"{key} AS successor")
    first_key = numbered_df.filter("place = 1").select(key).scalar()
    return numbered_df.join(successors, "place", "left").select(
        key, coalesce("successor", first_key).alias("successor")
    )
