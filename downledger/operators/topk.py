"""Top-k per group in two steps, so one large group never sorts in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, salt_col: str, salts: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with a ``rank`` column.

    First each group is split by ``pmod(hash(salt_col), salts)`` and the top ``k``
    of every piece is kept; the final ranking sorts at most ``k * salts`` rows
    per group.  Ties must be broken by ``order`` for a stable result.
    """
    salted = df.withColumn("__salt", F.pmod(F.hash(F.col(salt_col)), F.lit(salts)))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    partial = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return partial.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k).drop("__salt", "__r")
