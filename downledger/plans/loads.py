"""One run of all raw loads with control totals.

The totals are observed while the rows are written, by Spark's own metrics on the
running write, so they describe what this run stored and cost no further scan.  What
is counted on the way in is observed in a write without a shuffle, where a task that
is repeated after the loss of an executor counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from downledger.functions.calendar import lit_ts
from downledger.operators import contracts as C
from downledger.operators.evidence import stage_transactions
from downledger.params import RunParams
from downledger.plans.close import CONTRACT_QUARANTINE_TABLE, DEFAULT, TX_STAGE_TABLE
from downledger.plans.streams import READING_QUARANTINE_TABLE, split_readings, store_readings
from downledger.sources.sinks import replace_table
from downledger.sources.tables import Tables

CONTRACT_TABLE = "dl_contract_periods"

TOTALS = "source string, rows_read long, rows_stored long, rows_set_aside long, rows_out_of_scope long"


class RowCounts:
    """Numbers of rows that pass marked places of a write, read once it has ended."""

    def __init__(self):
        self._marks: dict[str, Observation] = {}

    def mark(self, df: DataFrame, name: str, **conditions: Column) -> DataFrame:
        """``df``, of which all rows are counted as ``name``, and those meeting a condition under its keyword."""
        self._marks[name] = Observation()
        met = [F.count_if(F.coalesce(condition, F.lit(False))).alias(key) for key, condition in conditions.items()]
        return df.observe(self._marks[name], F.count(F.lit(1)).alias(name), *met)

    def __getitem__(self, name: str) -> int:
        """The count ``name``; a plan that proved to have no rows counts none."""
        return next((seen[name] or 0 for seen in (mark.get for mark in self._marks.values()) if name in seen), 0)


def load_control_totals(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Load readings, transactions and contract requests; rows read, stored, set aside and out of scope of each.

    Readings and requests that cannot be used are stored apart with a reason.  Out
    of scope are transactions before the staging cut-off and requests without a
    chargeable marketer.
    """
    t = Tables(spark, data_dir)
    totals = []

    seen = RowCounts()
    _, bad = split_readings(seen.mark(t.readings, "read"))
    replace_table(seen.mark(bad, "set_aside"), READING_QUARANTINE_TABLE)
    good, _ = split_readings(t.readings)
    store_readings(seen.mark(good.hint("rebalance", "reading_day"), "stored"))
    totals.append(("status_reading", seen["read"], seen["stored"], seen["set_aside"], 0))

    seen = RowCounts()
    early = ~F.coalesce(F.col("tx_ts") >= lit_ts(params.stage_from), F.lit(False))
    staged = stage_transactions(seen.mark(t.transactions, "read", early=early), params.stage_from)
    replace_table(seen.mark(staged, "stored"), TX_STAGE_TABLE)
    totals.append(("acq_transaction", seen["read"], seen["stored"], 0, seen["early"]))

    seen = RowCounts()
    uncharged = F.coalesce(F.col("marketer_id") == params.excluded_marketer, F.lit(True))
    bad = C.contract_quarantine(seen.mark(t.requests, "read", uncharged=uncharged), params)
    replace_table(seen.mark(bad, "set_aside"), CONTRACT_QUARANTINE_TABLE)
    replace_table(seen.mark(C.contract_periods(t.requests, params), "stored"), CONTRACT_TABLE)
    totals.append(("contract_request", seen["read"], seen["stored"], seen["set_aside"], seen["uncharged"]))
    return spark.createDataFrame(totals, TOTALS)
