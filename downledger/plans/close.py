"""The monthly downtime close, step by step, as jobs over a folder of raw tables.

Each public function takes ``(spark, data_dir)`` plus optional ``RunParams`` and
returns one DataFrame.  Jobs whose result is a staging or fact table also write
it (``replace_table`` / ``replace_partitions``) and return the table as stored, so
a rerun leaves identical tables.  The chain is

    status_reading --> outage_report --> period_outages --+
    acq_transaction --> period_transactions --------------+--> outage_transaction_counts
        --> silent_outages --+
    contract_request --> contract_periods -------------+--> contract_attribution
        --> monthly_fact --> monthly_penalty
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downledger.functions.calendar import (
    label_month_key,
    persian_day_key,
    persian_month_key,
    persian_month_label,
    persian_text,
)
from downledger.operators import contracts as C
from downledger.operators import evidence as E
from downledger.operators import outages as O
from downledger.operators import states as S
from downledger.operators.billing import FACT_COLUMNS, PENALTY_COLUMNS, monthly_penalty_from_slices, monthly_slices, monthly_totals
from downledger.operators.dims import terminal_directory as directory_op
from downledger.operators.months import split_exact, split_legacy
from downledger.params import RunParams
from downledger.session import cut_lineage
from downledger.sources import sinks
from downledger.sources.tables import Tables

DEFAULT = RunParams()

# Table names written by the jobs (in the session's current database).
OUTAGE_TABLE = "dl_stage_outages"
PERIOD_OUTAGE_TABLE = "dl_stage_period_outages"
PERIOD_TX_TABLE = "dl_stage_period_transactions"
COUNTED_TABLE = "dl_stage_counted_outages"
TX_STAGE_TABLE = "dl_stage_transactions"
CONTRACT_QUARANTINE_TABLE = "dl_contract_quarantine"
SEGMENT_TABLE = "dl_contract_segments"
FACT_TABLE = "dl_monthly_fact"
PENALTY_TABLE = "dl_monthly_penalty"

FACT_DDL = (
    "terminal_code bigint, month_label string, marketer_id bigint, hours double, "
    "seg_start timestamp_ntz, seg_end timestamp_ntz, contract_start timestamp_ntz, "
    "contract_end timestamp_ntz, month_key int"
)
PENALTY_DDL = (
    "terminal_code bigint, month_label string, marketer_id bigint, hours double, "
    "month_id string, penalty double, month_key int"
)


def _month_key(label: str) -> int:
    y, m = label.split("/")
    return int(y) * 100 + int(m)


# --- pure plans ---------------------------------------------------------------------


def outages_df(t: Tables, p: RunParams = DEFAULT, keep_first: bool = False) -> DataFrame:
    """The outage report of ``t``, planned once per table handle and parameters.

    Building it runs eager work (bucket sizing, the change-point checkpoint), so
    jobs that use the outages along several paths share one plan.
    """
    return t.memo(("outages", p, keep_first), lambda: O.outage_report(t.readings, t.terminals, t.profiles, p, keep_first=keep_first))


def period_outages_df(t: Tables, p: RunParams = DEFAULT, outages: DataFrame | None = None) -> DataFrame:
    outages = outages_df(t, p) if outages is None else outages
    return O.period_outages(outages, p.period_start)


def period_transactions_df(t: Tables, p: RunParams = DEFAULT, outages: DataFrame | None = None) -> DataFrame:
    outages = outages_df(t, p) if outages is None else outages
    return E.period_transactions(t.transactions, outages, p.period_start, p.stage_from)


def counted_outages_df(t: Tables, p: RunParams = DEFAULT) -> DataFrame:
    transactions = E.coded_transactions(t.transactions, p.period_start, p.stage_from)
    return E.outage_transaction_counts(period_outages_df(t, p), transactions)


def silent_outages_df(t: Tables, p: RunParams = DEFAULT) -> DataFrame:
    return E.silent_outages(counted_outages_df(t, p), p.excluded_codes)


def contract_periods_df(t: Tables, p: RunParams = DEFAULT) -> DataFrame:
    return C.contract_periods(t.requests, p)


def segments_df(t: Tables, p: RunParams = DEFAULT, complete: bool = False) -> DataFrame:
    return C.attribute_outages(silent_outages_df(t, p), contract_periods_df(t, p), complete=complete)


def fact_df(t: Tables, p: RunParams = DEFAULT) -> DataFrame:
    """Legacy month slices of this run's segments, with ``seconds`` kept."""
    return monthly_slices(segments_df(t, p))


def penalty_df(t: Tables, p: RunParams = DEFAULT) -> DataFrame:
    return monthly_penalty_from_slices(fact_df(t, p), p.billed_month, p)


def penalty_exact_df(t: Tables, p: RunParams = DEFAULT) -> DataFrame:
    slices = monthly_slices(segments_df(t, p, complete=True), exact=True)
    return monthly_penalty_from_slices(slices, p.billed_month, p)


# --- jobs registered as queries ------------------------------------------------------


def asof_status_snapshot(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Each terminal's readings at its last instant before the horizon (ties kept)."""
    return S.asof_snapshot(Tables(spark, data_dir).readings, params.horizon)


def seeded_status_log(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """State at the horizon plus every later reading, with down codes collapsed."""
    return S.seeded_status_log(Tables(spark, data_dir).readings, params)


def status_change_points(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Readings where a terminal's collapsed status changes, plus rows on the horizon."""
    log = S.seeded_status_log(Tables(spark, data_dir).readings, params)
    return S.status_change_points(log, params).select("terminal_id", "event_ts", "status", "is_seed")


def status_intervals(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """State intervals of every status; the last state of a terminal ends at the run time."""
    log = S.seeded_status_log(Tables(spark, data_dir).readings, params)
    iv = S.status_intervals(S.status_change_points(log, params), params)
    return iv.select("terminal_id", "start_ts", "end_ts", "status", "end_status", "hours")


def terminal_directory(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Register rows with a known profile, with profile name and terminal code."""
    t = Tables(spark, data_dir)
    return directory_op(t.terminals, t.profiles)


def outage_report(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Down periods of at least ``min_hours``; replaces the outage staging table."""
    return sinks.replace_table(outages_df(Tables(spark, data_dir), params), OUTAGE_TABLE)


def outage_report_keep_first(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Outage report that also keeps the opening state of terminals first seen after the horizon."""
    return outages_df(Tables(spark, data_dir), params, keep_first=True)


def period_outages(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Outages of the billed period, start clipped; replaces the period staging table."""
    return sinks.replace_table(period_outages_df(Tables(spark, data_dir), params), PERIOD_OUTAGE_TABLE)


def period_transactions(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Transactions of the period at codes with an outage; replaces their staging table."""
    return sinks.replace_table(period_transactions_df(Tables(spark, data_dir), params), PERIOD_TX_TABLE)


def outage_transaction_counts(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Period outages with the number of transactions during each; replaces the counted table."""
    return sinks.replace_table(counted_outages_df(Tables(spark, data_dir), params), COUNTED_TABLE)


def silent_outages(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Period outages with no transaction at their code and a usable code."""
    return silent_outages_df(Tables(spark, data_dir), params)


def stage_transactions(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Transactions from the staging cut-off on; replaces the staging table whole."""
    staged = E.stage_transactions(Tables(spark, data_dir).transactions, params.stage_from)
    return sinks.replace_table(staged, TX_STAGE_TABLE)


def contract_periods(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Validity periods of chargeable requests; invalid date texts go to quarantine."""
    t = Tables(spark, data_dir)
    sinks.replace_table(C.contract_quarantine(t.requests, params), CONTRACT_QUARANTINE_TABLE)
    return contract_periods_df(t, params)


def persian_parse_contracts(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Every request's date texts parsed and validated as Persian dates."""
    return C.parse_contract_dates(Tables(spark, data_dir).requests)


def contract_attribution(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Charged segments (IN, cur, pre) of silent outages; replaces the segment table."""
    segs = segments_df(Tables(spark, data_dir), params).select(*C.SEGMENT_COLUMNS)
    return sinks.replace_table(segs, SEGMENT_TABLE)


def contract_attribution_complete(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Segments with spanning outages charged and no outage charged twice to one contract."""
    return segments_df(Tables(spark, data_dir), params, complete=True).select(*C.SEGMENT_COLUMNS)


def _fact_rows(slices: DataFrame) -> DataFrame:
    return slices.select(*FACT_COLUMNS, label_month_key(F.col("month_label")).alias("month_key"))


def monthly_fact(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Legacy month slices of every charged segment, stored partitioned by month."""
    slices = cut_lineage(fact_df(Tables(spark, data_dir), params).select(*FACT_COLUMNS))
    sinks.write_partitions(_fact_rows(slices), FACT_TABLE, "month_key", FACT_DDL)
    return slices


def monthly_downtime_hours(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Chargeable hours per code, month and marketer for every month the slices reach."""
    totals = monthly_totals(fact_df(Tables(spark, data_dir), params))
    return totals.select("terminal_code", "month_label", "month_key", "marketer_id", "hours")


def delete_fact_months(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Store this run's months in the monthly fact, then purge the purge months.

    Months stored by earlier runs stay as they are.  Returns the stored table
    after the purge, read at once so that later writers do not disturb it.
    """
    monthly_fact(spark, data_dir, params)
    table = sinks.delete_partitions(spark, FACT_TABLE, "month_key", [_month_key(m) for m in params.purge_months])
    return cut_lineage(table.select(*FACT_COLUMNS))


def monthly_penalty(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """The monthly close: billed-month hours per code and marketer, priced on the tariff.

    Stores the slices of this run in the monthly fact, each month replacing its
    stored one, purges the purge months from it and replaces the billed month in
    the penalty table.  Other months stay as earlier closes left them, and a
    rerun, or a restart after a stop, leaves identical tables.
    """
    slices = cut_lineage(fact_df(Tables(spark, data_dir), params))
    billed, purged = _month_key(params.billed_month), [_month_key(m) for m in params.purge_months]
    rows = _fact_rows(slices).where(~F.col("month_key").isin(purged))
    months = {row[0] for row in rows.select("month_key").distinct().collect()}
    sinks.replace_partitions(rows, FACT_TABLE, "month_key", months | {billed}, FACT_DDL)
    sinks.delete_partitions(spark, FACT_TABLE, "month_key", purged)
    penalty = cut_lineage(monthly_penalty_from_slices(slices, params.billed_month, params).select(*PENALTY_COLUMNS))
    sinks.replace_partitions(penalty.withColumn("month_key", F.lit(billed)), PENALTY_TABLE, "month_key", [billed], PENALTY_DDL)
    return penalty


def monthly_penalty_exact(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Corrected penalty: complete attribution and true month boundaries."""
    return penalty_exact_df(Tables(spark, data_dir), params)


def split_by_month(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Legacy month slices of every contract period (periods that do not run backwards)."""
    periods = contract_periods_df(Tables(spark, data_dir), params).where(F.col("end_ts") >= F.col("start_ts"))
    return split_legacy(periods, "start_ts", "end_ts").select(
        "request_id", "marketer_id", "month_label", (F.col("seconds") / F.lit(3600.0)).alias("hours")
    )


def split_by_month_exact(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """True Persian month slices of every non-empty contract period, to the second."""
    periods = contract_periods_df(Tables(spark, data_dir), params).where(F.col("end_ts") > F.col("start_ts"))
    return split_exact(periods, "start_ts", "end_ts").select(
        "request_id", "marketer_id", "month_label", (F.col("seconds") / F.lit(3600.0)).alias("hours")
    )


def persian_render_readings(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Every reading with its Persian timestamp, day key, month label and month key."""
    r = Tables(spark, data_dir).readings
    ts = F.col("reading_ts")
    return r.select(
        "terminal_id",
        "reading_ts",
        persian_text(ts).alias("persian_ts"),
        persian_day_key(ts).alias("day_key"),
        persian_month_label(ts).alias("month_label"),
        persian_month_key(ts).cast("int").alias("month_key"),
    )
