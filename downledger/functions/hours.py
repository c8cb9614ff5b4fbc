"""Durations and prices computed exactly.

Durations are carried as whole seconds and divided once at the end, because the
tariff jumps at its band edges: a rounding error at 45 hours would move a
penalty by tens of thousands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hours_decimal(seconds: Column) -> Column:
    """``seconds / 3600`` rounded half-up to 13 places, as ``decimal(38,13)``."""
    return (seconds.cast("decimal(20,0)") / F.lit(3600).cast("decimal(12,0)")).cast("decimal(38,13)")


def hours_double(seconds: Column) -> Column:
    return seconds.cast("double") / F.lit(3600.0)


def tiered_penalty(seconds: Column, tariff) -> Column:
    """Penalty for a monthly total of ``seconds`` on the banded tariff.

    ``tariff`` holds ``(lower, upper, base, rate)`` bands in hours; a band applies
    when ``lower < h <= upper`` and charges ``base + (h - lower) * rate``.  Totals
    above the last band get NULL.  The band is picked on exact seconds and the
    price is formed with a single division.
    """
    expr = None
    for lower, upper, base, rate in tariff:
        cond = (seconds > lower * 3600) & (seconds <= upper * 3600)
        value = (F.lit(base * 3600) + (seconds - F.lit(lower * 3600)) * F.lit(rate)).cast("double") / F.lit(3600.0)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr
