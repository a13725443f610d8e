"""Column expressions for scores. A score is a retention probability, so a low score means high risk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, lit, nullifzero, when

from termwise.functions.codes import flag

SCORE_DECIMALS = 4
DECISION_THRESHOLD = 0.5


def predicted_label(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the student is predicted to be retained. A score equal to the threshold predicts 0."""
    return flag(score > threshold)


def basis_points(score: Column) -> Column:
    """Convert a score to integer basis points, rounding its decimal value half up."""
    return (score.cast("decimal(5,4)") * 10_000).cast("long")


def percent_text(score: Column) -> Column:
    """A score as a percentage with two decimals: 0.57 gives ``57.00``, not ``56.99999999999999``."""
    return (score.cast("decimal(5,4)") * 100).cast("decimal(5,2)").cast("string")


def right_closed_bin(score: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the 1-based index of the equal-width bin with ``lo < score <= hi``, or 0 for a score at ``low``.

    Uses decimal arithmetic, so a score exactly on a bin edge falls in the lower bin.
    """
    decimal_score, decimal_low, decimal_high = (
        value.cast("decimal(31,30)") for value in (score, low, high)
    )
    bins_above = call_function(
        "div",
        (decimal_high - decimal_score) * num_bins,
        nullifzero(decimal_high - decimal_low),
    )
    return (
        when(score <= low, 0)
        .when(score >= high, num_bins)
        .otherwise(greatest(num_bins - bins_above, lit(1)))
    )
