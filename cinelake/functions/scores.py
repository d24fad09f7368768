"""Scoring expressions shared by the rankings and the rating models."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Distributed sums vary in their low-order bits, so scores are rounded before comparison.
TIE_DECIMALS = 9


def desc_rounded(score: str, decimals: int = TIE_DECIMALS) -> Column:
    """Return a descending, nulls-last sort key, rounded so float error does not break ties."""
    return expr(f"round({score}, {decimals})").desc()


def weighted_rating(rating: str, votes: str, mean_vote: str, min_votes: str) -> Column:
    """Compute the Bayesian average with a prior of ``min_votes`` votes at ``mean_vote``.

    Returns null if the total number of votes, including the prior, is zero.
    """
    total = f"({votes} + {min_votes})"
    return expr(
        f"try_divide({votes}, {total}) * {rating} + try_divide({min_votes}, {total}) * {mean_vote}"
    )


def clip(value: str, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return expr(
        f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"
    )
