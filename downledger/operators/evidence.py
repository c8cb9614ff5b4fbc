"""Transaction evidence against outages.

An outage during which its terminal code transacted is contradicted and is not
billed.  Matching is by five-character terminal code, so transactions of another
terminal sharing the code count too.

The range match "transaction time between outage start and end" is done as an
equi-join on ``(terminal_code, day bucket)``: transactions are first aggregated
per ``(code, tx_ts)`` (map-side partial aggregation, so repeats and a hot code
shrink before the shuffle), and each outage is expanded into the day buckets it
touches.  A transaction lies in exactly one bucket, so it is never counted twice,
and the join never compares rows of a code whose days do not meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downledger.functions.calendar import lit_ts
from downledger.functions.codes import terminal_code
from downledger.operators.neighbors import time_bucket

DAY = 86400


def stage_transactions(transactions: DataFrame, stage_from) -> DataFrame:
    """Transactions from ``stage_from`` on, unchanged; no upper bound."""
    return transactions.filter(F.col("tx_ts") >= lit_ts(stage_from))


def coded_transactions(transactions: DataFrame, period_start, stage_from) -> DataFrame:
    """Transactions from the period start on as tx_ts, terminal_code, tx_type, amount; repeats kept."""
    lower = F.greatest(lit_ts(period_start), lit_ts(stage_from))
    return transactions.filter(F.col("tx_ts") >= lower).select(
        "tx_ts", terminal_code(F.col("terminal")).alias("terminal_code"), "tx_type", "amount"
    )


def period_transactions(
    transactions: DataFrame, outages: DataFrame, period_start, stage_from
) -> DataFrame:
    """Transactions from the period start on at codes of any reported outage.

    Returns tx_ts, terminal_code, tx_type, amount; repeats kept.
    """
    codes = outages.select(terminal_code(F.col("serial")).alias("terminal_code")).where(
        F.col("terminal_code").isNotNull()
    ).distinct()
    tx = coded_transactions(transactions, period_start, stage_from)
    return tx.join(codes, on="terminal_code", how="left_semi").select("tx_ts", "terminal_code", "tx_type", "amount")


def _tx_points(tx: DataFrame, code: str = "terminal_code", ts: str = "tx_ts") -> DataFrame:
    """Transactions aggregated per code and instant."""
    return (
        tx.where(F.col(code).isNotNull())
        .groupBy(F.col(code).alias("__code"), F.col(ts).alias("__ts"))
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.sum("amount").alias("__amount"),
        )
        .withColumn("__bucket", time_bucket(F.col("__ts"), DAY))
    )


def interval_evidence(
    intervals: DataFrame,
    tx: DataFrame,
    id_cols: list[str],
    code: str = "terminal_code",
    start: str = "start_ts",
    end: str = "end_ts",
) -> DataFrame:
    """Per interval: transactions with the same code and ``start <= tx_ts <= end``.

    Returns the interval columns plus tx_count (0 when none), first_tx_ts, last_tx_ts and
    amount_total (NULL when no matching amount).  ``intervals`` must be unique
    on ``id_cols``; intervals with a NULL code match nothing.
    """
    points = _tx_points(tx)
    spans = intervals.where(F.col(code).isNotNull()).select(
        *id_cols,
        F.col(code).alias("__code"),
        F.col(start).alias("__s"),
        F.col(end).alias("__e"),
        F.explode(
            F.sequence(time_bucket(F.col(start), DAY), time_bucket(F.col(end), DAY))
        ).alias("__bucket"),
    )
    matched = (
        spans.join(points, on=["__code", "__bucket"], how="inner")
        .where((F.col("__ts") >= F.col("__s")) & (F.col("__ts") <= F.col("__e")))
        .groupBy(*id_cols)
        .agg(
            F.sum("__n").alias("tx_count"),
            F.min("__ts").alias("first_tx_ts"),
            F.max("__ts").alias("last_tx_ts"),
            F.sum("__amount").alias("amount_total"),
        )
    )
    return intervals.join(matched, on=id_cols, how="left").withColumn(
        "tx_count", F.coalesce(F.col("tx_count"), F.lit(0)).cast("bigint")
    ).withColumn("amount_total", F.col("amount_total").cast("decimal(28,2)"))


def outage_transaction_counts(period_outages: DataFrame, period_tx: DataFrame) -> DataFrame:
    """Every period outage with ``tx_count``, transactions at its code during it."""
    ids = ["terminal_id", "start_ts", "end_ts"]
    return interval_evidence(period_outages, period_tx, ids).drop("first_tx_ts", "last_tx_ts", "amount_total")


def silent_outages(counted: DataFrame, excluded_codes=()) -> DataFrame:
    """Counted outages with no transaction and a usable, non-excluded code."""
    keep = (F.col("tx_count") == 0) & F.col("terminal_code").isNotNull()
    if excluded_codes:
        keep = keep & ~F.col("terminal_code").isin(list(excluded_codes))
    return counted.filter(keep).drop("tx_count")
