"""Issued bills: a lasting history of monthly closes, corrections to it, and late contracts.

The closes write two tables partitioned by month, the charged slices and the
penalties.  Closing or billing a month again replaces that month only.  Each job
keeps its own pair of tables, named by ``prefix``; give two jobs the same prefix
to let them work on one history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downledger.functions.calendar import idiv, label_month_key, month_index_start, seconds_between
from downledger.operators.billing import FACT_COLUMNS, PENALTY_COLUMNS, monthly_penalty_from_slices, monthly_totals, price_totals
from downledger.operators.months import month_grid, month_windows
from downledger.operators.replay import monthly_closes, next_month, slices_at_closes
from downledger.params import RunParams
from downledger.plans.close import DEFAULT, FACT_DDL, PENALTY_DDL, contract_periods_df, fact_df
from downledger.plans.reports import BACKFILL_FIRST, BACKFILL_LAST, backfill_df
from downledger.session import cut_lineage
from downledger.sources import sinks
from downledger.sources.tables import Tables


def _store(slices: DataFrame, penalties: DataFrame, labels: list[str], prefix: str) -> None:
    """Replace the months ``labels`` in both tables."""
    keys = [key for label in labels for key in _keys(label, label)]
    for rows, name, columns, ddl in (
        (slices, f"{prefix}_fact", FACT_COLUMNS, FACT_DDL),
        (penalties, f"{prefix}_penalty", PENALTY_COLUMNS, PENALTY_DDL),
    ):
        keyed = rows.select(*columns, label_month_key(F.col("month_label")).cast("int").alias("month_key"))
        sinks.replace_partitions(keyed, name, "month_key", keys, ddl)


def _keys(first: str, last: str) -> list[int]:
    return [year * 100 + month for _, year, month in month_grid(first, last)]


def _stored(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """The table's rows as they are now, so that a later close does not disturb the result."""
    return cut_lineage(spark.table(name).select(*columns))


def issued_slices_df(t: Tables, p: RunParams = DEFAULT, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST) -> DataFrame:
    """Charged slices of the closes ``first`` to ``last``, each from what was known at its time."""
    tables = t.readings, t.terminals, t.profiles, t.transactions, t.requests, t.filings
    return slices_at_closes(*tables, monthly_closes(first, last), p)


def issued_penalties_df(t: Tables, p: RunParams = DEFAULT) -> DataFrame:
    """Penalties of all closes as issued."""
    return price_totals(monthly_totals(issued_slices_df(t, p)), p)


def close_months(t: Tables, first: str, last: str, prefix: str, params: RunParams = DEFAULT) -> None:
    """Close the months ``first`` to ``last`` in order and store slices and penalties.

    A month closed earlier and not in the range stays as issued.  The month after
    the last one is removed from the slices, as every close does.
    """
    slices = cut_lineage(issued_slices_df(t, params, first, last))
    labels = [label for label, _, _ in month_grid(first, last)]
    _store(slices, price_totals(monthly_totals(slices), params), labels, prefix)
    following = next_month(last)
    sinks.delete_partitions(t.spark, f"{prefix}_fact", "month_key", _keys(following, following))


def rebill_month(t: Tables, prefix: str, params: RunParams = DEFAULT) -> None:
    """Bill ``params.billed_month`` again from everything known today; other months stay as issued."""
    slices = cut_lineage(fact_df(t, params).where(F.col("month_label") == params.billed_month))
    _store(slices, monthly_penalty_from_slices(slices, params.billed_month, params), [params.billed_month], prefix)


def penalty_history(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, prefix: str = "dl_issued") -> DataFrame:
    """The penalty table after closing 1400/1 to 1401/9 in order, each bill from what was known then."""
    close_months(Tables(spark, data_dir), BACKFILL_FIRST, BACKFILL_LAST, prefix, params)
    return _stored(spark, f"{prefix}_penalty", PENALTY_COLUMNS)


def monthly_fact_history(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, prefix: str = "dl_issued_slices") -> DataFrame:
    """The charged slices behind every issued bill, to trace penalties to outages and contracts."""
    close_months(Tables(spark, data_dir), BACKFILL_FIRST, BACKFILL_LAST, prefix, params)
    return _stored(spark, f"{prefix}_fact", FACT_COLUMNS)


def rebill_past_month(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, prefix: str = "dl_rebilled") -> DataFrame:
    """The penalty history with the billed month restated from everything known today."""
    t = Tables(spark, data_dir)
    close_months(t, BACKFILL_FIRST, BACKFILL_LAST, prefix, params)
    rebill_month(t, prefix, params)
    return _stored(spark, f"{prefix}_penalty", PENALTY_COLUMNS)


def penalty_adjustments(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Credit and debit notes: restated minus issued penalty, where they differ.

    A bill that exists on one side only counts as 0 on the other; a bill above
    the priced hours has no penalty, and then the adjustment is NULL.
    """
    t = Tables(spark, data_dir)
    keys = ["terminal_code", "month_label", "marketer_id"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*keys, F.col("penalty").alias(f"{name}_penalty"), F.lit(True).alias(f"has_{name}"))

    def amount(name: str):
        return F.when(F.col(f"has_{name}").isNull(), F.lit(0.0)).otherwise(F.col(f"{name}_penalty"))

    both = side(issued_penalties_df(t, params), "issued").join(side(backfill_df(t, params), "restated"), keys, "full_outer")
    noted = both.withColumn("adjustment", F.round(amount("restated") - amount("issued"), 2))
    return noted.where(F.col("adjustment").isNull() | (F.col("adjustment") != 0)).select(
        *keys, "issued_penalty", "restated_penalty", "adjustment"
    )


def backdated_contracts(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Contracts filed after they began, the closed months they missed and what others were billed there."""
    t = Tables(spark, data_dir)
    filed = t.filings.groupBy("request_id").agg(F.min("filed_at").alias("filed_at"))
    late = cut_lineage(contract_periods_df(t, params).join(filed, "request_id").where(F.col("filed_at") > F.col("start_ts")))
    months = month_windows(late.where(F.col("end_ts") > F.col("start_ts")), "start_ts", "end_ts", BACKFILL_FIRST, BACKFILL_LAST)
    following = idiv(F.col("month_key"), 100) * 12 + F.col("month_key") % 100
    missed = months.where(month_index_start(following) <= F.col("filed_at")).select("request_id", "terminal_code", "marketer_id", "month_label")
    # Stored first: else the join's conditions reach down to requests that no bill covers, whose codes need not be numbers.
    bills = cut_lineage(issued_penalties_df(t, params)).select(
        F.lpad(F.col("terminal_code").cast("string"), 5, "0").alias("terminal_code"),
        "month_label",
        F.col("marketer_id").alias("billed_marketer"),
        "penalty",
    )
    billed = F.when(F.col("billed_marketer") != F.col("marketer_id"), F.col("penalty"))
    per_request = (
        missed.join(bills, ["terminal_code", "month_label"], "left")
        .groupBy("request_id")
        .agg(F.countDistinct("month_label").alias("missed_months"), F.sum(billed).alias("billed_others"))
    )
    return late.join(per_request, "request_id", "left").select(
        "request_id",
        "terminal_code",
        "marketer_id",
        "start_ts",
        "filed_at",
        (seconds_between(F.col("start_ts"), F.col("filed_at")) / F.lit(86400.0)).alias("days_late"),
        F.coalesce("missed_months", F.lit(0)).cast("bigint").alias("missed_months"),
        F.coalesce("billed_others", F.lit(0.0)).alias("billed_others"),
    )
