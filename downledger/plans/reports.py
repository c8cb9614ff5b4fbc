"""Billing history and downtime reports built on the close's intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downledger.functions.calendar import (
    label_month_key,
    lit_ts,
    month_index_start,
    month_label,
    persian_day_key,
    persian_month_index,
    persian_month_label,
    seconds_between,
)
from downledger.functions.codes import collapse_status, normalised_tx_type, terminal_code
from downledger.functions.hours import hours_double
from downledger.operators import states as S
from downledger.operators.backfill import backfill_penalties, billing_runs
from downledger.operators.billing import PENALTY_COLUMNS
from downledger.operators.dims import bounded_broadcast, terminal_directory
from downledger.operators.months import month_grid, month_windows
from downledger.operators.topk import top_k
from downledger.params import RunParams
from downledger.plans.close import (
    DEFAULT,
    contract_periods_df,
    outages_df,
    penalty_df,
    penalty_exact_df,
)
from downledger.session import cut_lineage
from downledger.sources import sinks
from downledger.sources.tables import Tables

BACKFILL_FIRST, BACKFILL_LAST = "1400/1", "1401/9"
BACKFILL_TABLE = "dl_penalty_backfill"
BACKFILL_DDL = (
    "terminal_code bigint, month_label string, marketer_id bigint, hours double, "
    "month_id string, penalty double, month_key int"
)


def _outage_seconds(df: DataFrame) -> DataFrame:
    return df.withColumn("seconds", seconds_between(F.col("start_ts"), F.col("end_ts")))


# --- billing history ---------------------------------------------------------------


def backfill_df(t: Tables, p: RunParams = DEFAULT, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST) -> DataFrame:
    runs = billing_runs(first, last)
    return backfill_penalties(outages_df(t, p), t.transactions, contract_periods_df(t, p), runs, p)


def penalty_backfill(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Penalties of months 1400/1 to 1401/9, each billed as if closed on its own.

    Writes one partition per month of the backfill table; every month of the
    range is replaced (an empty month is cleared), other months are untouched.
    """
    rows = cut_lineage(backfill_df(Tables(spark, data_dir), params).withColumn("month_key", label_month_key(F.col("month_label"))))
    keys = [y * 100 + m for _, y, m in month_grid(BACKFILL_FIRST, BACKFILL_LAST)]
    sinks.replace_partitions(rows, BACKFILL_TABLE, "month_key", keys, BACKFILL_DDL)
    return rows.select(*PENALTY_COLUMNS)


def penalty_reconciliation(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Legacy against corrected billing of the billed month per terminal code and marketer."""
    t = Tables(spark, data_dir)
    legacy = penalty_df(t, params).select(
        "terminal_code", "marketer_id", F.col("hours").alias("legacy_hours"), F.col("penalty").alias("legacy_penalty")
    )
    exact = penalty_exact_df(t, params).select(
        "terminal_code", "marketer_id", F.col("hours").alias("exact_hours"), F.col("penalty").alias("exact_penalty")
    )
    both = legacy.join(exact, on=["terminal_code", "marketer_id"], how="full_outer")

    def side(hours: str, pen: str):
        # A missing row counts as 0; a present row with a NULL penalty stays NULL.
        return F.when(F.col(hours).isNull(), F.lit(0.0)).otherwise(F.col(pen))

    return both.select(
        "terminal_code",
        "marketer_id",
        "legacy_hours",
        "exact_hours",
        "legacy_penalty",
        "exact_penalty",
        (side("exact_hours", "exact_penalty") - side("legacy_hours", "legacy_penalty")).alias("penalty_delta"),
    )


def marketer_monthly_summary(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Terminals penalised, hours and penalty per marketer and month of the backfill."""
    rows = backfill_df(Tables(spark, data_dir), params)
    return rows.groupBy("marketer_id", "month_label").agg(
        F.countDistinct("terminal_code").alias("terminals"),
        F.sum("hours").alias("hours"),
        F.coalesce(F.sum("penalty"), F.lit(0.0)).alias("penalty"),
        F.count(F.when(F.col("penalty").isNull(), F.lit(1))).alias("unpriced"),
    )


def penalty_running_totals(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Cumulative hours and penalty per terminal code and marketer across backfilled months.

    A pair has at most one row per month of the range, so the window partition
    per pair is bounded by the number of months.
    """
    rows = backfill_df(Tables(spark, data_dir), params).withColumn("month_key", label_month_key(F.col("month_label")))
    w = Window.partitionBy("terminal_code", "marketer_id").orderBy("month_key").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "terminal_code",
        "marketer_id",
        "month_label",
        "month_key",
        F.sum("hours").over(w).alias("cumulative_hours"),
        F.sum(F.coalesce(F.col("penalty"), F.lit(0.0))).over(w).alias("cumulative_penalty"),
        F.count(F.lit(1)).over(w).alias("months_charged"),
    )


# --- state snapshots and timelines ---------------------------------------------------


def terminal_status_at_month_start(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Each terminal's latest reading strictly before day 1 of every month 1399/10 to 1401/10.

    Readings are grouped by the first month start after them (one partial
    aggregate per terminal and month), then a running maximum over at most 25
    months per terminal carries the latest reading forward to months without
    readings.  Ties go to the later ``logged_at``, then the higher status.
    """
    grid = month_grid("1399/10", "1401/10")
    first_idx = grid[0][1] * 12 + grid[0][2] - 1
    n = len(grid)
    r = Tables(spark, data_dir).readings
    slot = F.greatest(persian_month_index(F.col("reading_ts")) + 1 - first_idx, F.lit(0))
    best = (
        r.withColumn("slot", slot)
        .where(F.col("slot") < n)
        .groupBy("terminal_id", "slot")
        .agg(F.max(F.struct("reading_ts", "logged_at", "final_status")).alias("best"))
    )
    starts = best.groupBy("terminal_id").agg(F.min("slot").alias("first_slot"))
    cells = starts.select("terminal_id", F.explode(F.sequence(F.col("first_slot"), F.lit(n - 1))).alias("slot"))
    w = Window.partitionBy("terminal_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    filled = cells.join(best, on=["terminal_id", "slot"], how="left").withColumn("latest", F.max("best").over(w))
    idx = F.col("slot") + first_idx
    y = F.floor(idx / 12).cast("int")
    m = (idx - y * 12 + 1).cast("int")
    return filled.select(
        month_label(y, m).alias("month_label"),
        "terminal_id",
        F.col("latest.reading_ts").alias("reading_ts"),
        F.col("latest.final_status").alias("final_status"),
        collapse_status(F.col("latest.final_status"), params.down_above, params.down_code).alias("status"),
    )


def effective_marketer_timeline(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Non-overlapping pieces per terminal code with the governing (highest) request.

    Piece edges are all period starts and ends of the code.  Each piece is
    matched to the periods covering its start through an equi-join on
    ``(code, 30-day bucket)``, so only periods that reach the piece's bucket are
    compared; the highest covering request wins, and adjacent pieces of the same
    request are merged.
    """
    periods = contract_periods_df(Tables(spark, data_dir), params).where(F.col("end_ts") > F.col("start_ts"))
    bucket_s = 30 * 86400
    from downledger.functions.calendar import epoch_seconds


    def bucket(c):
        return F.floor(epoch_seconds(c) / F.lit(bucket_s)).cast("long")

    edges = periods.select("terminal_code", F.explode(F.array("start_ts", "end_ts")).alias("edge")).distinct()
    we = Window.partitionBy("terminal_code").orderBy("edge")
    pieces = edges.withColumn("next_edge", F.lead("edge").over(we)).where(F.col("next_edge").isNotNull())
    pieces = pieces.withColumn("bucket", bucket(F.col("edge")))
    spans = periods.select(
        "terminal_code",
        "request_id",
        "marketer_id",
        "start_ts",
        "end_ts",
        F.explode(
            F.sequence(bucket(F.col("start_ts")), bucket(F.timestamp_add("SECOND", F.lit(-1), F.col("end_ts"))))
        ).alias("bucket"),
    )
    covered = (
        pieces.join(spans, on=["terminal_code", "bucket"], how="inner")
        .where((F.col("start_ts") <= F.col("edge")) & (F.col("end_ts") > F.col("edge")))
        .groupBy("terminal_code", "edge", "next_edge")
        .agg(F.max(F.struct("request_id", "marketer_id")).alias("gov"))
    )
    wc = Window.partitionBy("terminal_code").orderBy("edge")
    prev_req = F.lag("gov.request_id").over(wc)
    prev_end = F.lag("next_edge").over(wc)
    marked = covered.withColumn(
        "new_piece",
        (prev_req.isNull() | (prev_req != F.col("gov.request_id")) | (prev_end != F.col("edge"))).cast("int"),
    ).withColumn("piece_no", F.sum("new_piece").over(wc.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("terminal_code", "piece_no").agg(
        F.min("edge").alias("from_ts"),
        F.max("next_edge").alias("to_ts"),
        F.first("gov.request_id").alias("request_id"),
        F.first("gov.marketer_id").alias("marketer_id"),
    ).drop("piece_no")


def first_state_losses(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Terminals first seen after the horizon and the time their opening state is ignored."""
    r = Tables(spark, data_dir).readings
    h = lit_ts(params.horizon)
    status = collapse_status(F.col("final_status"), params.down_above, params.down_code)
    firsts = r.groupBy("terminal_id").agg(
        F.min("reading_ts").alias("first_ts"),
        F.min(F.struct("reading_ts", "logged_at", status.alias("status"))).alias("first_row"),
    ).where(F.col("first_ts") >= h)
    log = S.seeded_status_log(r, params)
    changes = S.status_change_points(log, params).groupBy("terminal_id").agg(F.min("event_ts").alias("first_change"))
    out = firsts.join(changes, on="terminal_id", how="left")
    until = F.coalesce(F.col("first_change"), lit_ts(params.as_of))
    return out.select(
        "terminal_id",
        "first_ts",
        F.col("first_row.status").alias("first_status"),
        hours_double(seconds_between(F.col("first_ts"), until)).alias("lost_hours"),
    )


# --- outage analytics ----------------------------------------------------------------


def incident_merge(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, gap_minutes: int = 15) -> DataFrame:
    """Outages separated by recoveries of at most ``gap_minutes`` merged into incidents.

    A terminal's outages are at least three hours long and never overlap, so a
    terminal holds at most (log span / 3 h) of them: the per-terminal window is
    bounded by time, not by the number of readings.
    """
    o = _outage_seconds(outages_df(Tables(spark, data_dir), params))
    w = Window.partitionBy("terminal_id").orderBy("start_ts", "end_ts")
    prior_end = F.max("end_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.timestamp_add("SECOND", F.lit(gap_minutes * 60), prior_end)
    marked = o.withColumn("new_incident", (prior_end.isNull() | (F.col("start_ts") > gap)).cast("int"))
    marked = marked.withColumn("incident_no", F.sum("new_incident").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    inc = marked.groupBy("terminal_id", "incident_no").agg(
        F.min("start_ts").alias("incident_start"),
        F.max("end_ts").alias("incident_end"),
        F.count(F.lit(1)).alias("outages"),
        F.sum("seconds").alias("down_seconds"),
    )
    return inc.select(
        "terminal_id",
        "incident_start",
        "incident_end",
        "outages",
        hours_double(F.col("down_seconds")).alias("down_hours"),
        hours_double(seconds_between(F.col("incident_start"), F.col("incident_end"))).alias("span_hours"),
    )


def daily_downtime_by_profile(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Down hours and down terminals per profile and Persian day, outages cut at midnight."""
    o = outages_df(Tables(spark, data_dir), params)
    days = o.select(
        "terminal_id",
        "profile_name",
        "start_ts",
        "end_ts",
        F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))).alias("day"),
    )
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add(F.col("day"), 1).cast("timestamp_ntz")
    overlap = seconds_between(F.greatest(F.col("start_ts"), day_start), F.least(F.col("end_ts"), day_end))
    cut = days.withColumn("seconds", overlap).where(F.col("seconds") > 0)
    return cut.groupBy("profile_name", persian_day_key(F.col("day")).alias("day_key")).agg(
        hours_double(F.sum("seconds")).alias("down_hours"),
        F.countDistinct("terminal_id").alias("terminals"),
    )


def terminal_monthly_availability(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Share of observed time each terminal was down per true Persian month 1400/1 to 1401/9."""
    r = Tables(spark, data_dir).readings
    iv = S.status_intervals(S.status_change_points(S.seeded_status_log(r, params), params), params)
    cut = month_windows(iv.where(F.col("end_ts") > F.col("start_ts")), "start_ts", "end_ts", "1400/1", "1401/9")
    agg = cut.groupBy("terminal_id", "month_label").agg(
        F.sum("seconds").alias("observed"),
        F.sum(F.when(F.col("status") == params.down_code, F.col("seconds")).otherwise(F.lit(0))).alias("down"),
    )
    return agg.where(F.col("observed") > 0).select(
        "terminal_id",
        "month_label",
        hours_double(F.col("observed")).alias("observed_hours"),
        hours_double(F.col("down")).alias("down_hours"),
        (F.lit(1.0) - F.col("down") / F.col("observed")).alias("availability"),
    )


def top_downtime_terminals(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, k: int = 10) -> DataFrame:
    """The ``k`` terminals with most outage hours in each true Persian month."""
    o = outages_df(Tables(spark, data_dir), params)
    from downledger.operators.months import split_exact

    per = (
        split_exact(o.where(F.col("end_ts") > F.col("start_ts")), "start_ts", "end_ts")
        .groupBy("month_label", "terminal_id", "serial")
        .agg(F.sum("seconds").alias("seconds"))
    )
    ranked = top_k(per, ["month_label"], [F.col("seconds").desc(), F.col("terminal_id").asc()], k, "terminal_id")
    return ranked.select(
        "month_label", F.col("rank").cast("int").alias("rank"), "terminal_id", "serial",
        hours_double(F.col("seconds")).alias("down_hours"),
    )


DURATION_BANDS = [("3-6", 3, 6), ("6-12", 6, 12), ("12-24", 12, 24), ("24-72", 24, 72), ("72-168", 72, 168), ("168+", 168, None)]


def outage_duration_histogram(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Outage count and hours per Persian month of start and duration band."""
    o = _outage_seconds(outages_df(Tables(spark, data_dir), params))
    band = None
    for label, lo, hi in DURATION_BANDS:
        cond = F.col("seconds") >= lo * 3600
        if hi is not None:
            cond = cond & (F.col("seconds") < hi * 3600)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return (
        o.withColumn("band", band)
        .where(F.col("band").isNotNull())
        .groupBy(persian_month_label(F.col("start_ts")).alias("month_label"), "band")
        .agg(F.count(F.lit(1)).alias("outages"), hours_double(F.sum("seconds")).alias("hours"))
    )


def repeat_failure_terminals(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, min_outages: int = 3) -> DataFrame:
    """Terminals with at least ``min_outages`` outages starting in one Persian month."""
    o = _outage_seconds(outages_df(Tables(spark, data_dir), params))
    g = o.groupBy("terminal_id", "serial", persian_month_label(F.col("start_ts")).alias("month_label")).agg(
        F.count(F.lit(1)).alias("outages"), hours_double(F.sum("seconds")).alias("hours")
    )
    return g.where(F.col("outages") >= min_outages)


def time_between_outages(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Number of outages and mean and longest gap between consecutive outage starts."""
    o = outages_df(Tables(spark, data_dir), params)
    w = Window.partitionBy("terminal_id").orderBy("start_ts")
    gaps = o.withColumn("gap", seconds_between(F.lag("start_ts").over(w), F.col("start_ts")))
    g = gaps.groupBy("terminal_id").agg(
        F.count(F.lit(1)).alias("outages"),
        F.min("start_ts").alias("first"),
        F.max("start_ts").alias("last"),
        F.max("gap").alias("max_gap"),
    )
    return g.where(F.col("outages") >= 2).select(
        "terminal_id",
        "outages",
        (hours_double(seconds_between(F.col("first"), F.col("last"))) / (F.col("outages") - 1)).alias("mean_gap_hours"),
        hours_double(F.col("max_gap")).alias("max_gap_hours"),
    )


def outage_start_hour_profile(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Outage count and hours by weekday and hour of start."""
    o = _outage_seconds(outages_df(Tables(spark, data_dir), params))
    return o.groupBy(
        F.date_format(F.col("start_ts"), "EEEE").alias("weekday"), F.hour("start_ts").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("outages"), hours_double(F.sum("seconds")).alias("hours"))


def status_code_mix(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Readings per Persian month, profile and raw status.

    Readings are first counted per terminal, month and status (map-side partial
    aggregation shrinks a chatty terminal to a few rows), and only those counts
    meet the register.
    """
    t = Tables(spark, data_dir)
    counts = t.readings.groupBy(
        "terminal_id", persian_month_label(F.col("reading_ts")).alias("month_label"), "final_status"
    ).agg(F.count(F.lit(1)).alias("n"))
    names = t.terminals.join(bounded_broadcast(t.profiles), on="profile_id", how="inner").select("terminal_id", "profile_name")
    return (
        counts.join(names, on="terminal_id", how="left")
        .groupBy("month_label", "profile_name", "final_status")
        .agg(F.sum("n").alias("readings"))
    )


def downtime_vs_activity(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Outage hours beside transaction counts per terminal and true Persian month 1400/1 to 1401/9."""
    t = Tables(spark, data_dir)
    labels = [g[0] for g in month_grid("1400/1", "1401/9")]
    o = outages_df(t, params)
    down = (
        month_windows(o.where(F.col("end_ts") > F.col("start_ts")), "start_ts", "end_ts", "1400/1", "1401/9")
        .groupBy("terminal_id", "month_label")
        .agg(F.sum("seconds").alias("seconds"))
    )
    tx = (
        t.transactions.select(
            terminal_code(F.col("terminal")).alias("terminal_code"),
            persian_month_label(F.col("tx_ts")).alias("month_label"),
        )
        .where(F.col("terminal_code").isNotNull() & F.col("month_label").isin(labels))
        .groupBy("terminal_code", "month_label")
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )
    d = terminal_directory(t.terminals, t.profiles).where(F.col("terminal_code").isNotNull())
    activity = d.select("terminal_id", "terminal_code").join(tx, on="terminal_code", how="inner").drop("terminal_code")
    dir_ids = terminal_directory(t.terminals, t.profiles).select("terminal_id")
    down = down.join(dir_ids, on="terminal_id", how="left_semi")
    both = down.join(activity, on=["terminal_id", "month_label"], how="full_outer")
    return both.select(
        "terminal_id",
        "month_label",
        hours_double(F.coalesce(F.col("seconds"), F.lit(0))).alias("down_hours"),
        F.coalesce(F.col("tx_count"), F.lit(0)).cast("bigint").alias("tx_count"),
    ).where((F.col("down_hours") > 0) | (F.col("tx_count") > 0))


def marketer_coverage(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Codes held and contracted hours per marketer and true Persian month 1397/1 to 1401/10."""
    periods = contract_periods_df(Tables(spark, data_dir), params).where(F.col("end_ts") > F.col("start_ts"))
    cut = month_windows(periods, "start_ts", "end_ts", "1397/1", "1401/10")
    return cut.groupBy("marketer_id", "month_label").agg(
        F.countDistinct("terminal_code").alias("codes"),
        hours_double(F.sum("seconds")).alias("contracted_hours"),
    )


def contract_gap_report(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Hours per terminal code and true Persian month 1400/1 to 1401/9 with no covering contract.

    Covered time is the union of the code's periods inside the month: periods are
    cut into months, merged with a running maximum of their ends (gaps and
    islands per code and month), and the merged length is subtracted from the
    month's length.
    """
    t = Tables(spark, data_dir)
    grid = month_grid("1400/1", "1401/9")
    codes = terminal_directory(t.terminals, t.profiles).where(F.col("terminal_code").isNotNull()).select("terminal_code").distinct()
    months = F.array(*[F.lit(y * 12 + m - 1) for _, y, m in grid])
    cells = codes.select("terminal_code", F.explode(months).alias("idx"))
    cells = cells.select(
        "terminal_code",
        month_label(F.floor(F.col("idx") / 12).cast("int"), (F.col("idx") - F.floor(F.col("idx") / 12) * 12 + 1).cast("int")).alias("month_label"),
        seconds_between(month_index_start(F.col("idx")), month_index_start(F.col("idx") + 1)).alias("month_seconds"),
    )
    periods = contract_periods_df(t, params).where(F.col("end_ts") > F.col("start_ts"))
    cut = month_windows(periods, "start_ts", "end_ts", "1400/1", "1401/9").select(
        "terminal_code", "month_label", "start_ts", "end_ts", "month_key"
    )
    from downledger.functions.calendar import persian_to_ts

    y = F.floor(F.col("month_key") / 100).cast("int")
    m = (F.col("month_key") - y * 100).cast("int")
    ms = persian_to_ts(y, m, F.lit(1))
    cut = cut.withColumn("s", F.greatest(F.col("start_ts"), ms)).withColumn(
        "e", F.least(F.col("end_ts"), month_index_start(y * 12 + m))
    )
    w = Window.partitionBy("terminal_code", "month_label").orderBy("s", "e")
    prior = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = cut.withColumn("new", (prior.isNull() | (F.col("s") > prior)).cast("int")).withColumn(
        "island", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = islands.groupBy("terminal_code", "month_label", "island").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    covered = merged.groupBy("terminal_code", "month_label").agg(
        F.sum(seconds_between(F.col("s"), F.col("e"))).alias("covered")
    )
    out = cells.join(covered, on=["terminal_code", "month_label"], how="left")
    gap = F.col("month_seconds") - F.coalesce(F.col("covered"), F.lit(0))
    return out.select("terminal_code", "month_label", hours_double(gap).alias("uncovered_hours")).where(
        F.col("uncovered_hours") > 0
    )


def status_flapping_days(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, min_changes: int = 10) -> DataFrame:
    """Terminal-days with at least ``min_changes`` status changes after the horizon."""
    r = Tables(spark, data_dir).readings
    cp = S.status_change_points(S.seeded_status_log(r, params), params)
    return (
        cp.where(~F.col("is_seed") & (F.col("event_ts") > lit_ts(params.horizon)))
        .groupBy("terminal_id", F.to_date("event_ts").alias("change_day"))
        .agg(F.count(F.lit(1)).alias("changes"))
        .where(F.col("changes") >= min_changes)
    )


def transaction_daily_volume(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Transaction count and amount per terminal code, Persian day and normalised type."""
    tx = Tables(spark, data_dir).transactions
    code = terminal_code(F.col("terminal"))
    return (
        tx.where(code.isNotNull())
        .groupBy(
            code.alias("terminal_code"),
            persian_day_key(F.col("tx_ts")).alias("day_key"),
            normalised_tx_type(F.col("tx_type")).alias("tx_type"),
        )
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").cast("decimal(28,2)").alias("amount_total"))
    )
