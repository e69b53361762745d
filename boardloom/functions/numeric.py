"""Exact rounding of ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, scale: float = 1.0,
                digits: int = 1) -> Column:
    """Round ``scale * numerator / denominator`` half away from zero.

    Works on the exact ratio of two non-negative whole numbers: with
    ``m = 10**digits`` the result is ``floor((2*s*m*n + d) / (2*d)) / m``,
    computed in integer arithmetic, so no floating-point near-tie can round
    the wrong way. NULL when the denominator is zero or NULL.
    """
    m = 10 ** digits
    factor = int(round(scale * m))
    n = numerator.cast("long")
    d = denominator.cast("long")
    top = n * (2 * factor) + d
    # top - top % (2d) is an exact multiple of 2d, so the division is exact.
    q = (top - top % (d * 2)) / (d * 2)
    return F.when(d > 0, q / F.lit(float(m)))


def pct(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """100 x numerator / denominator, rounded half away from zero."""
    return round_ratio(numerator, denominator, 100.0, digits)
