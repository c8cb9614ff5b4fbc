"""Service levels: terminals down at once, marketers' availability, and sales lost to outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downledger.functions.calendar import epoch_seconds, idiv, lit_ts, month_index_start, seconds_between
from downledger.functions.codes import normalised_tx_type, terminal_code
from downledger.functions.hours import hours_double
from downledger.operators import states as S
from downledger.operators.dims import terminal_directory
from downledger.operators.months import month_windows
from downledger.operators.neighbors import time_bucket, with_neighbor
from downledger.operators.outages import described_outages, down_intervals
from downledger.params import RunParams
from downledger.plans.close import DEFAULT, outages_df
from downledger.plans.reports import BACKFILL_FIRST, BACKFILL_LAST, effective_marketer_timeline
from downledger.session import cut_lineage
from downledger.sources.tables import Tables

DAY = 86400


def state_intervals(t: Tables, p: RunParams) -> DataFrame:
    return S.status_intervals(S.status_change_points(S.seeded_status_log(t.readings, p), p), p)


def concurrent_outages(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Step curve of the number of terminals down at once, from the horizon to the run time.

    Starts and ends are summed per instant, then accumulated within each day on
    top of the total of the days before; only one row per day is ever summed in
    a single task.
    """
    outages = outages_df(Tables(spark, data_dir), params)
    changes = outages.select(
        F.explode(F.array(F.struct(F.col("start_ts").alias("from_ts"), F.lit(1).alias("change")), F.struct(F.col("end_ts").alias("from_ts"), F.lit(-1).alias("change")))).alias("c")
    ).select("c.*")
    opening = spark.range(1).select(lit_ts(params.horizon).alias("from_ts"), F.lit(0).alias("change"))
    steps = changes.unionByName(opening).groupBy("from_ts").agg(F.sum("change").alias("change"))
    steps = steps.where((F.col("from_ts") < lit_ts(params.as_of)) & ((F.col("change") != 0) | (F.col("from_ts") == lit_ts(params.horizon))))
    steps = cut_lineage(steps.withColumn("day", time_bucket(F.col("from_ts"), DAY)))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("day").agg(F.sum("change").alias("total")).select("day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("day").orderBy("from_ts").rowsBetween(Window.unboundedPreceding, 0)
    counted = steps.join(days, "day").withColumn("terminals_down", F.col("before") + F.sum("change").over(within))
    curve = with_neighbor(counted, [], "day", ["from_ts"], ["from_ts"], direction="next", prefix="next_", keys_never_null=True)
    return curve.select("from_ts", F.coalesce("next_from_ts", lit_ts(params.as_of)).alias("to_ts"), F.col("terminals_down").cast("bigint").alias("terminals_down"))


def by_billing_month(df: DataFrame, start: str, end: str) -> DataFrame:
    """``df`` cut at true month boundaries, with ``month_label``; only months of the billing history."""
    parts = month_windows(df, start, end, BACKFILL_FIRST, BACKFILL_LAST)
    month = idiv(F.col("month_key"), 100) * 12 + F.col("month_key") % 100 - 1
    cut = {start: F.greatest(start, month_index_start(month)), end: F.least(end, month_index_start(month + 1))}
    return parts.withColumns(cut).drop("month_key", "seconds")


def marketer_availability(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Observed and down hours of the terminals in each marketer's care, per Persian month.

    A terminal's state intervals leave no gaps, so its observed time is one span.
    Spans, down intervals and the marketers' timeline are cut by month and met on
    terminal code and month.
    """
    t = Tables(spark, data_dir)
    states = cut_lineage(state_intervals(t, params).select("terminal_id", "start_ts", "end_ts", "status"))
    observed = states.groupBy("terminal_id").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
    down = states.where(F.col("status") == params.down_code).select("terminal_id", "start_ts", "end_ts")
    times = observed.withColumn("down", F.lit(0)).unionByName(down.withColumn("down", F.lit(1)))
    codes = terminal_directory(t.terminals, t.profiles).select("terminal_id", "terminal_code")
    times = by_billing_month(times.join(codes, "terminal_id"), "start_ts", "end_ts")
    cares = by_billing_month(effective_marketer_timeline(spark, data_dir, params), "from_ts", "to_ts")
    seconds = seconds_between(F.greatest("start_ts", "from_ts"), F.least("end_ts", "to_ts"))
    held = times.join(cares, ["terminal_code", "month_label"]).withColumn("seconds", seconds).where("seconds > 0")

    def total(down: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("down") == down, F.col("seconds"))), F.lit(0))

    per_terminal = held.groupBy("marketer_id", "month_label", "terminal_id").agg(total(0).alias("observed"), total(1).alias("down"))
    sums = per_terminal.groupBy("marketer_id", "month_label").agg(
        F.count("*").alias("terminals"), F.sum("observed").alias("observed"), F.sum("down").alias("down")
    )
    return sums.select(
        "marketer_id",
        "month_label",
        "terminals",
        hours_double(F.col("observed")).alias("observed_hours"),
        hours_double(F.col("down")).alias("down_hours"),
        (F.col("down") / F.col("observed")).alias("down_share"),
    )


def _clock_seconds(start: Column, end: Column) -> Column:
    """Seconds of ``start..end`` in each clock hour, as an array of 24."""

    def until(ts: Column, hour: Column) -> Column:
        seconds = epoch_seconds(ts)
        day = F.floor(seconds / F.lit(DAY))
        return day * 3600 + F.least(F.greatest(seconds - day * DAY - hour * 3600, F.lit(0)), F.lit(3600))

    return F.transform(F.sequence(F.lit(0), F.lit(23)), lambda hour: until(end, hour) - until(start, hour))


def lost_sales_estimate(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Purchases each outage probably cost, from the terminal's usual sales at those hours of the day.

    Rates come from the terminal's up time: all its sales and hours since its
    first known state, less those during its outages.
    """
    t = Tables(spark, data_dir)
    codes = terminal_directory(t.terminals, t.profiles).where("terminal_code is not null").select("terminal_id", "terminal_code")
    states = state_intervals(t, params)  # read for the outages and for the first known state alike
    outages = described_outages(down_intervals(states, params), t.terminals, t.profiles).select("terminal_id", "start_ts", "end_ts")
    outages = cut_lineage(outages.join(codes, "terminal_id"))
    spans = states.groupBy("terminal_id").agg(F.min("start_ts").alias("first_ts"))
    spans = cut_lineage(spans.join(outages.select("terminal_id", "terminal_code").distinct(), "terminal_id"))

    sales = (
        t.transactions.where((normalised_tx_type(F.col("tx_type")) == "PURCHASE") & F.col("amount").isNotNull() & (F.col("tx_ts") < lit_ts(params.as_of)))
        .groupBy(terminal_code(F.col("terminal")).alias("terminal_code"), "tx_ts")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("clock_hour", F.hour("tx_ts"))
    )
    days = F.explode(F.sequence(time_bucket(F.col("start_ts"), DAY), time_bucket(F.col("end_ts"), DAY)))
    during = (
        outages.withColumn("day", days)
        .join(sales.withColumn("day", time_bucket(F.col("tx_ts"), DAY)), ["terminal_code", "day"])
        .where((F.col("tx_ts") >= F.col("start_ts")) & (F.col("tx_ts") < F.col("end_ts")))
        .groupBy("terminal_id", "start_ts", "clock_hour")
        .agg(F.sum("amount").alias("amount"))
    )
    during = cut_lineage(during)
    # Terminals that share a code mostly start together, at the horizon: sales are added up once per start, not per terminal.
    since = ["terminal_code", "first_ts"]
    known = spans.select(*since).distinct().join(sales, "terminal_code").where(F.col("tx_ts") >= F.col("first_ts"))
    ever = spans.join(known.groupBy(*since, "clock_hour").agg(F.sum("amount").alias("amount")), since)
    seconds = F.posexplode(_clock_seconds(F.col("start_ts"), F.col("end_ts"))).alias("clock_hour", "seconds")
    missed = outages.select("terminal_id", "start_ts", seconds)
    span_seconds = F.posexplode(_clock_seconds(F.col("first_ts"), lit_ts(params.as_of))).alias("clock_hour", "seconds")

    none = F.lit(0).cast("decimal(28,2)")
    parts = [
        ever.select("terminal_id", "clock_hour", F.lit(0).alias("seconds"), F.col("amount").cast("decimal(28,2)").alias("amount")),
        during.select("terminal_id", "clock_hour", F.lit(0).alias("seconds"), (-F.col("amount")).cast("decimal(28,2)").alias("amount")),
        spans.select("terminal_id", span_seconds).withColumn("amount", none),
        missed.select("terminal_id", "clock_hour", (-F.col("seconds")).alias("seconds")).withColumn("amount", none),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    usual = rows.groupBy("terminal_id", "clock_hour").agg(F.sum("seconds").alias("up"), F.sum("amount").cast("double").alias("sold"))
    rate = F.when(F.col("up") > 0, F.col("sold") / F.col("up")).otherwise(F.lit(0.0))
    expected = (
        missed.join(usual.select("terminal_id", "clock_hour", rate.alias("rate")), ["terminal_id", "clock_hour"])
        .groupBy("terminal_id", "start_ts")
        .agg(F.sum(F.col("seconds") * F.col("rate")).alias("expected_amount"))
    )
    actual = during.groupBy("terminal_id", "start_ts").agg(F.sum("amount").alias("actual_amount"))
    keys = ["terminal_id", "start_ts"]
    return outages.join(expected, keys, "left").join(actual, keys, "left").select(
        *keys, "end_ts", "expected_amount", F.coalesce("actual_amount", F.lit(0)).cast("decimal(28,2)").alias("actual_amount")
    )
