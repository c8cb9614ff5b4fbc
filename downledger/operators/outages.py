"""Outage report: down states of at least ``min_hours``, with terminal details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downledger.functions.calendar import lit_ts, persian_text, seconds_between
from downledger.functions.codes import terminal_code
from downledger.functions.hours import hours_decimal
from downledger.operators.dims import terminal_directory
from downledger.operators.states import seeded_status_log, status_change_points, status_intervals
from downledger.params import RunParams

OUTAGE_COLUMNS = [
    "terminal_id",
    "serial",
    "profile_name",
    "start_ts",
    "start_persian",
    "end_ts",
    "end_persian",
    "end_status",
    "hours",
]


def down_intervals(intervals: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """Intervals in the down state lasting at least ``min_hours`` (compared in seconds)."""
    return intervals.filter(
        (F.col("status") == params.down_code) & (F.col("seconds") >= params.min_hours * 3600)
    )


def outage_report(
    readings: DataFrame,
    terminals: DataFrame,
    profiles: DataFrame,
    params: RunParams = RunParams(),
    keep_first: bool = False,
) -> DataFrame:
    """Qualifying outages of registered terminals with a known profile.

    The dimension join runs after the windows, on the few outage rows, so
    duplicate or missing register rows cannot distort the intervals.
    """
    log = seeded_status_log(readings.filter(F.col("reading_ts") <= lit_ts(params.as_of)), params)
    changes = status_change_points(log, params, keep_first=keep_first)
    down = down_intervals(status_intervals(changes, params), params)
    return described_outages(down, terminals, profiles)


def described_outages(down: DataFrame, terminals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Outages (``terminal_id, start_ts, end_ts, end_status``) with terminal details, Persian times and length."""
    directory = terminal_directory(terminals, profiles).select("terminal_id", "serial", "profile_name")
    return down.join(directory, on="terminal_id", how="inner").select(
        "terminal_id",
        "serial",
        "profile_name",
        "start_ts",
        persian_text(F.col("start_ts")).alias("start_persian"),
        "end_ts",
        persian_text(F.col("end_ts")).alias("end_persian"),
        "end_status",
        hours_decimal(seconds_between(F.col("start_ts"), F.col("end_ts"))).alias("hours"),
    )


def period_outages(outages: DataFrame, period_start) -> DataFrame:
    """Outages ending on or after the period start, with their start clipped to it.

    ``hours`` keeps the unclipped length; ``terminal_code`` is the last five
    characters of the serial as stored (NULL for shorter serials).
    """
    p = lit_ts(period_start)
    start = F.greatest(F.col("start_ts"), p)
    return outages.filter(F.col("end_ts") >= p).select(
        "terminal_id",
        terminal_code(F.col("serial")).alias("terminal_code"),
        "profile_name",
        start.alias("start_ts"),
        F.when(F.col("start_ts") < p, persian_text(p)).otherwise(F.col("start_persian")).alias("start_persian"),
        "end_ts",
        "end_persian",
        "end_status",
        "hours",
    )
