"""Ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, as a double.

    The division runs in decimal arithmetic (18 fractional digits), so ties
    round as exact arithmetic would: 41 / 40 gives 1.03, where rounding the
    double 1.025 would not. A zero or null denominator gives null.
    """
    exact = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return F.round(exact, places).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, or 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
