"""Dot products, norms and hashes of vectors stored in array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt

# Unrolling longer sums would make the expression tree too deep.
_MAX_UNROLLED_WIDTH = 128


def _array_sum_sql(values: str) -> str:
    return f"aggregate({values}, 0D, (total, part) -> total + part)"


def dot(left: str, right: str, width: int | None = None) -> Column:
    """Compute the double-precision dot product of two dense vectors; null if either is null.

    Pass the vectors' ``width`` to unroll the sum, since Spark's codegen does not support lambdas.
    """
    if width and width <= _MAX_UNROLLED_WIDTH:
        return expr(
            " + ".join(f"double({left}[{j}]) * {right}[{j}]" for j in range(width))
        )
    return expr(_array_sum_sql(f"zip_with({left}, {right}, (a, b) -> double(a) * b)"))


def norm(vector: str) -> Column:
    """Compute the L2 norm of a dense vector."""
    return sqrt(dot(vector, vector))


def fingerprint(vector: str) -> dict[str, Column]:
    """Hash a vector into two 64-bit columns, which are much faster to group by than the vector."""
    return {f"_hash{seed}": expr(f"xxhash64({seed}, {vector})") for seed in (1, 2)}


def sparse_dot(left: str, right: str) -> Column:
    """Compute the dot product of two ``(term_id, weight)`` arrays; null if either is null."""
    left_map, right_map = (
        f"map_from_arrays({vec}.term_id, {vec}.weight)" for vec in (left, right)
    )
    products = (
        f"map_zip_with({left_map}, {right_map}, (term, a, b) -> coalesce(a * b, 0D))"
    )
    return expr(_array_sum_sql(f"map_values({products})"))
