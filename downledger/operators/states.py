"""Status log to state intervals.

The chain is: as-of snapshot at the horizon, seeded log, change points, state
intervals.  It follows the legacy monthly rules exactly:

* Each terminal starts with all of its readings at its last instant before the
  horizon, restamped to the horizon (ties kept).
* Statuses above ``down_above`` collapse into ``down_code``; NULL stays NULL.
* A terminal's rows are ordered by time, then seed rows first, then arrival
  (``logged_at``), then status with NULL first.
* A row is a change point when it lies on the horizon, or when it has a previous
  row and both statuses are non-NULL and differ.  So a terminal's first row after
  the horizon is dropped, and a NULL status hides the change into it and out of
  it.  ``keep_first=True`` also keeps every terminal's first row.
* Each change point opens a state that ends at the next change point (taking its
  status as ``end_status``), or at ``as_of`` with its own status.

Per-terminal neighbours come from ``with_neighbor``, split by time buckets, so
one very busy terminal does not end up in one task.  The log promises a
terminal and a time on every reading, so keys are declared never NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downledger.functions.calendar import lit_ts, seconds_between
from downledger.functions.codes import collapse_status
from downledger.functions.hours import hours_decimal
from downledger.operators.neighbors import adaptive_time_bucket, time_bucket, with_neighbor
from downledger.params import RunParams
from downledger.session import cut_lineage

_ORDER = ["event_ts", "seed_rank", "logged_at", "status"]


def asof_snapshot(readings: DataFrame, horizon) -> DataFrame:
    """Every reading at each terminal's latest ``reading_ts`` strictly before ``horizon``.

    The latest instant comes from a grouped ``max`` (map-side partial
    aggregation), and the readings at it from a semi-join on
    ``(terminal_id, reading_ts)``, so no terminal is gathered in one task.
    """
    h = lit_ts(horizon)
    before = readings.filter(F.col("reading_ts") < h)
    latest = before.groupBy("terminal_id").agg(F.max("reading_ts").alias("reading_ts"))
    return before.join(latest, on=["terminal_id", "reading_ts"], how="left_semi")


def seeded_status_log(readings: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """Snapshot rows restamped to the horizon plus all readings from the horizon on.

    Columns: terminal_id, event_ts, final_status, status, is_seed, logged_at.
    """
    h = lit_ts(params.horizon)
    seed = asof_snapshot(readings, params.horizon).select(
        "terminal_id", h.alias("event_ts"), "final_status", F.lit(True).alias("is_seed"), "logged_at"
    )
    live = readings.filter(F.col("reading_ts") >= h).select(
        "terminal_id", F.col("reading_ts").alias("event_ts"), "final_status", F.lit(False).alias("is_seed"), "logged_at"
    )
    return seed.unionByName(live).select(
        "terminal_id",
        "event_ts",
        "final_status",
        collapse_status(F.col("final_status"), params.down_above, params.down_code).alias("status"),
        "is_seed",
        "logged_at",
    )


def _ordered(log: DataFrame) -> DataFrame:
    return log.withColumn("seed_rank", F.when(F.col("is_seed"), F.lit(0)).otherwise(F.lit(1)))


def status_change_points(
    log: DataFrame, params: RunParams = RunParams(), keep_first: bool = False
) -> DataFrame:
    """Change points of a seeded log (see module docstring).

    Returns terminal_id, event_ts, status, is_seed, logged_at, seed_rank and
    time_bucket (the partitioning column, reused by ``status_intervals``).
    """
    h = lit_ts(params.horizon)
    ordered = adaptive_time_bucket(
        _ordered(log).drop("final_status"),  # a column that only one branch below needs would cost a second shuffle
        ["terminal_id"],
        "event_ts",
        params.rows_per_bucket,
        sizing=log.where(~F.col("is_seed")).select("terminal_id", "event_ts"),
    )
    marked = with_neighbor(
        ordered,
        keys=["terminal_id"],
        bucket="time_bucket",
        order=_ORDER,
        carry=["status"],
        direction="prev",
        prefix="prev_",
        keys_never_null=True,
    )
    changed = (
        F.col("prev_exists")
        & F.col("prev_status").isNotNull()
        & F.col("status").isNotNull()
        & (F.col("prev_status") != F.col("status"))
    )
    keep = (F.col("event_ts") == h) | changed
    if keep_first:
        keep = keep | ~F.col("prev_exists")
    return marked.filter(keep).select(
        "terminal_id", "event_ts", "status", "is_seed", "logged_at", "seed_rank", "time_bucket"
    )


def status_intervals(changes: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """State intervals from change points; the last state of a terminal ends at ``as_of``.

    Change points after ``as_of`` are ignored.  Returns terminal_id, start_ts,
    end_ts, status, end_status, seconds, hours.
    """
    a = lit_ts(params.as_of)
    pts = changes.filter(F.col("event_ts") <= a)
    if "time_bucket" not in pts.columns:
        pts = pts.withColumn("time_bucket", time_bucket(F.col("event_ts"), params.bucket_seconds))
    # Change points are far fewer than readings.  Materialising them in the shared
    # checkpoint folder keeps the next step from recomputing them in each of its
    # branches, keeps their partitioning, and bounds the work lost with an executor.
    pts = cut_lineage(pts.drop("is_seed"))
    paired = with_neighbor(
        pts,
        keys=["terminal_id"],
        bucket="time_bucket",
        order=_ORDER,
        carry=["event_ts", "status"],
        direction="next",
        prefix="next_",
        keys_never_null=True,
    )
    end_ts = F.when(F.col("next_exists"), F.col("next_event_ts")).otherwise(a)
    end_status = F.when(F.col("next_exists"), F.col("next_status")).otherwise(F.col("status"))
    out = paired.select(
        "terminal_id",
        F.col("event_ts").alias("start_ts"),
        end_ts.alias("end_ts"),
        F.col("status").cast("int").alias("status"),
        end_status.cast("int").alias("end_status"),
    )
    secs = seconds_between(F.col("start_ts"), F.col("end_ts"))
    return out.withColumn("seconds", secs).withColumn("hours", hours_decimal(F.col("seconds")))
