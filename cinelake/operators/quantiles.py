"""Exact quantiles that, unlike Spark's ``percentile``, never hold all values in one task."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from cinelake.operators.ordering import add_running_totals

# A signed 64-bit column spans 2 * 64 powers of two, so a histogram has at most 65,536 buckets.
_BUCKETS_PER_DOUBLING = 512


class HistogramQuantiles:
    """Exact order statistics of an integer column, computed from bounded-size histograms.

    Buckets are log-scaled. Values below about 700 each get their own bucket, so a quantile of
    counts usually needs only one aggregation. A wider bucket is refined with a histogram of its
    own rows, which is at least 700 times finer.
    """

    def __init__(self, df: DataFrame, column: str):
        self._values = df.selectExpr(f"bigint({column}) AS value").dropna()
        self._buckets = self._histogram(self._values, origin=0)
        self._refined: dict[Row, list[Row]] = {}
        self.size = sum(bucket.n for bucket in self._buckets)

    def value_at(self, position: int) -> int:
        """Return the value at a 0-based position in ascending order."""
        if not 0 <= position < self.size:
            raise IndexError(f"position {position} among {self.size} values")
        buckets = self._buckets
        while True:
            for bucket in buckets:
                if position < bucket.n:
                    break
                position -= bucket.n
            if bucket.low == bucket.high or position == 0:
                return bucket.low
            if position == bucket.n - 1:
                return bucket.high
            buckets = self._refine(bucket)

    def quantile(self, fraction: float) -> float | None:
        """Return the linearly interpolated quantile, or ``None`` if there are no values."""
        if not self.size:
            return None
        position = Fraction(str(fraction)) * (self.size - 1)
        lower = self.value_at(math.floor(position))
        upper = self.value_at(math.ceil(position))
        return float(lower + (upper - lower) * (position % 1))

    def covering(self, fraction: float | Fraction) -> int | None:
        """Return the nearest-rank quantile, or ``None`` if there are no values.

        This is the smallest value with at least ``fraction`` of all values at or below it.
        """
        rank = math.ceil(Fraction(str(fraction)) * self.size)
        return self.value_at(rank - 1) if self.size else None

    def _refine(self, bucket: Row) -> list[Row]:
        if bucket not in self._refined:
            bucket_values = self._values.filter(
                f"value BETWEEN {bucket.low} AND {bucket.high}"
            )
            self._refined[bucket] = self._histogram(bucket_values, origin=bucket.low)
        return self._refined[bucket]

    @staticmethod
    def _histogram(values: DataFrame, origin: int) -> list[Row]:
        distance = f"double(value - ({origin}))"
        bucket_id = f"bigint(signum({distance}) * {_BUCKETS_PER_DOUBLING} * log2(1 + abs({distance})))"
        buckets = values.groupBy(expr(bucket_id)).agg(
            expr("min(value) AS low"), expr("max(value) AS high"), expr("count(*) AS n")
        )
        return sorted(buckets.select("low", "high", "n").collect())


def compute_group_quantile(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    fraction: float,
    output_column: str,
) -> DataFrame:
    """Compute the linearly interpolated quantile of a numeric column for each group.

    The output columns are ``(*group_by, output_column)``.
    """
    counts = (
        df.dropna(subset=[column]).groupBy(*group_by, column).agg(expr("count(*) AS n"))
    )
    # Use decimal arithmetic: in floating point, 0.9 * 70 would land just beyond position 63.
    position = expr(f"{fraction}BD * (group_total - 1)")
    return (
        add_running_totals(counts, group_by, [column], weight="n")
        .withColumn("position", position)
        .filter(
            "running_total > floor(position) AND running_total - n <= ceil(position)"
        )
        .groupBy(*group_by)
        .agg(
            expr(f"double(min({column})) AS below"),
            expr(f"double(max({column})) AS above"),
            expr("double(max(position % 1)) AS part"),
        )
        .selectExpr(*group_by, f"below + (above - below) * part AS {output_column}")
    )


def split_into_range_batches(
    df: DataFrame, range_key: str, n_batches: int
) -> list[DataFrame]:
    """Split rows into roughly equal batches by ranges of a non-null integer expression."""
    quantiles = HistogramQuantiles(df, range_key)
    fractions = (Fraction(batch, n_batches) for batch in range(1, n_batches))
    boundaries = [quantiles.covering(fraction) or 0 for fraction in fractions]
    lower_filters = ["true", *(f"{range_key} > {boundary}" for boundary in boundaries)]
    upper_filters = [*(f"{range_key} <= {boundary}" for boundary in boundaries), "true"]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_filters, upper_filters)
    ]
