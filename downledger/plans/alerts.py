"""Warnings that a terminal's outages have used up the month's free hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downledger.functions.calendar import month_index_start
from downledger.functions.codes import terminal_code
from downledger.operators.dims import terminal_directory
from downledger.operators.months import month_windows
from downledger.params import RunParams
from downledger.plans.close import DEFAULT
from downledger.plans.reports import BACKFILL_FIRST, BACKFILL_LAST, effective_marketer_timeline
from downledger.plans.streams import run_outage_stream, streamed_outages
from downledger.sources.tables import Tables
from downledger.streaming.io import MergedTable, stream_paths

ALERTS = "terminal_id long, month_label string, used_up_at timestamp_ntz, total_hours double, changed_in long"


def used_up_allowances(outages: DataFrame, free_hours: int) -> DataFrame:
    """``terminal_id, month_label, used_up_at, total_hours`` where a month's outages last longer than ``free_hours``.

    ``used_up_at`` is the first instant at which they have lasted that long.  A
    terminal has few outages in a month, as each lasts hours.
    """
    free = free_hours * 3600
    parts = month_windows(outages, "start_ts", "end_ts", BACKFILL_FIRST, BACKFILL_LAST)
    month = Window.partitionBy("terminal_id", "month_label")
    earlier = F.sum("seconds").over(month.orderBy("start_ts").rowsBetween(Window.unboundedPreceding, 0)) - F.col("seconds")
    totals = parts.withColumns({"earlier": earlier, "total": F.sum("seconds").over(month)})
    first_day = month_index_start(F.floor(F.col("month_key") / 100) * 12 + F.col("month_key") % 100 - 1)
    used_up = F.timestamp_add("SECOND", F.lit(free) - F.col("earlier"), F.greatest("start_ts", first_day))
    reached = (F.col("total") > free) & (F.col("earlier") < free) & (F.col("earlier") + F.col("seconds") >= free)
    return totals.where(reached).select("terminal_id", "month_label", used_up.alias("used_up_at"), (F.col("total") / F.lit(3600.0)).alias("total_hours"))


def _latest_word(alerts: DataFrame) -> DataFrame:
    """What the last batch that concerned a terminal says about it."""
    last = alerts.groupBy("terminal_id").agg(F.max("changed_in").alias("changed_in"))
    return alerts.join(last, ["terminal_id", "changed_in"], "left_semi")


def stream_allowance_alerts(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, max_late_hours: int = 24) -> DataFrame:
    """Terminals whose outages used up the free hours of a month, with the marketer who had them then.

    After each batch the months of the terminals whose outages it changed are judged
    again.  An open outage counts as going on, so its alert stands before it ends,
    with the instant from which it holds; a recovery or a late reading corrects or
    withdraws it.
    """
    _, out = stream_paths(spark, "stream_allowance_alerts_given", data_dir)
    alerts = MergedTable(spark, out, ALERTS, _latest_word)
    t = Tables(spark, data_dir)
    known = terminal_directory(t.terminals, t.profiles).select("terminal_id", terminal_code(F.col("serial")).alias("terminal_code"))

    def judge(table: MergedTable, changes: DataFrame, batch_id: int) -> None:
        concerned = changes.select("terminal_id").distinct()
        outages = streamed_outages(table.rows().join(concerned, "terminal_id", "left_semi"))
        # a terminal without an alert has a row without a month, which withdraws earlier ones
        judged = concerned.join(used_up_allowances(outages, params.free_hours), "terminal_id", "left")
        alerts.add(judged.withColumn("changed_in", F.lit(batch_id).cast("long")), batch_id)

    run_outage_stream(spark, data_dir, "stream_allowance_alerts", params, max_late_hours, judge)
    given = alerts.compact().where("month_label is not null").join(known, "terminal_id")
    pieces = effective_marketer_timeline(spark, data_dir, params).select(F.col("terminal_code").alias("code"), "from_ts", "to_ts", "marketer_id")
    in_care = (F.col("terminal_code") == F.col("code")) & (F.col("from_ts") <= F.col("used_up_at")) & (F.col("used_up_at") < F.col("to_ts"))
    return given.join(pieces, in_care, "left").select("terminal_id", "month_label", "used_up_at", "marketer_id", "total_hours")
