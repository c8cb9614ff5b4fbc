"""Splitting intervals over Persian calendar months.

Two rules are offered:

* ``split_legacy`` reproduces the monthly close's historical rule exactly.  It
  reads the Persian year, month, day, hour and minute of both ends; months 1 to 6
  count 31 days and the others 30 (month 12 too, even in a common year).  When
  both ends fall in the same month number - whatever the years - the slice is
  the exact length.  Otherwise the start month gets
  ``(len(m1) - d1) * 24 + 24 - H1 - M1/60`` hours, the end month
  ``(d2 - 1) * 24 + H2 + M2/60`` and each month number strictly between them a
  full month, labelled with the end year.  Seconds are ignored across months,
  years are never compared and an end exactly at a month start gives a
  zero-hour slice.
* ``split_exact`` cuts at true month boundaries (local midnight of day 1, leap
  years included) and conserves every second.

Both expand rows with ``explode(sequence(...))`` and compute each slice with
plain column arithmetic, so the work stays in generated code and never leaves
the row's partition.  Durations are whole seconds in ``seconds``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downledger.functions.calendar import (
    idiv,
    month_index_start,
    month_label,
    persian_date_struct,
    persian_month_index,
    seconds_between,
)


def _legacy_len(m: Column) -> Column:
    return F.when(m < 7, F.lit(31)).otherwise(F.lit(30))


def split_legacy(df: DataFrame, start: str, end: str) -> DataFrame:
    """Add ``month_label`` and ``seconds`` slices of ``start..end`` by the legacy rule."""
    p1, p2 = "__p1", "__p2"
    base = df.withColumn(p1, persian_date_struct(F.col(start))).withColumn(p2, persian_date_struct(F.col(end)))
    y1, m1, d1 = F.col(f"{p1}.y"), F.col(f"{p1}.m"), F.col(f"{p1}.d")
    y2, m2, d2 = F.col(f"{p2}.y"), F.col(f"{p2}.m"), F.col(f"{p2}.d")
    same = m1 == m2
    slots = F.when(same, F.lit(1)).otherwise(F.lit(2) + F.greatest(m2 - m1 - 1, F.lit(0)))
    exploded = base.withColumn("__slot", F.explode(F.sequence(F.lit(0), slots - 1)))
    slot = F.col("__slot")
    mid = m1 + slot - 1
    first_min = (_legacy_len(m1) - d1) * 1440 + (F.lit(24) - F.hour(F.col(start))) * 60 - F.minute(F.col(start))
    last_min = (d2 - 1) * 1440 + F.hour(F.col(end)) * 60 + F.minute(F.col(end))
    label = (
        F.when(same | (slot == 0), month_label(y1, m1))
        .when(slot == 1, month_label(y2, m2))
        .otherwise(month_label(y2, mid))
    )
    seconds = (
        F.when(same, seconds_between(F.col(start), F.col(end)))
        .when(slot == 0, first_min * 60)
        .when(slot == 1, last_min * 60)
        .otherwise(_legacy_len(mid) * 86400)
    ).cast("long")
    return exploded.withColumn("month_label", label).withColumn("seconds", seconds).drop(p1, p2, "__slot")


def split_exact(df: DataFrame, start: str, end: str) -> DataFrame:
    """Add ``month_label``, ``month_key`` and ``seconds`` for every true Persian month
    that the half-open interval ``start..end`` overlaps by more than zero seconds."""
    idx = F.explode(F.sequence(persian_month_index(F.col(start)), persian_month_index(F.col(end))))
    exploded = df.withColumn("__idx", idx)
    i = F.col("__idx")
    ms = month_index_start(i)
    me = month_index_start(i + 1)
    overlap = seconds_between(F.greatest(F.col(start), ms), F.least(F.col(end), me))
    y = idiv(i, 12)
    m = i - y * 12 + 1
    return (
        exploded.withColumn("seconds", overlap.cast("long"))
        .where(F.col("seconds") > 0)
        .withColumn("month_label", month_label(y, m))
        .withColumn("month_key", (y * 100 + m).cast("int"))
        .drop("__idx")
    )


def month_grid(first_label: str, last_label: str) -> list[tuple[str, int, int]]:
    """Persian months from ``first_label`` to ``last_label`` (``YYYY/M``), inclusive,
    as ``(label, year, month)``.  This is a parameter-sized list built on the driver."""
    y, m = (int(x) for x in first_label.split("/"))
    ly, lm = (int(x) for x in last_label.split("/"))
    out = []
    while (y, m) <= (ly, lm):
        out.append((f"{y}/{m}", y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_windows(df: DataFrame, start: str, end: str, first_label: str, last_label: str) -> DataFrame:
    """Exact month slices of ``start..end`` restricted to the months of a label range."""
    labels = [g[0] for g in month_grid(first_label, last_label)]
    return split_exact(df, start, end).where(F.col("month_label").isin(labels))
