"""Where down time goes: what of it can be charged, which sites fail as a whole, how fast marketers repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downledger.functions.calendar import lit_ts, seconds_between
from downledger.functions.codes import terminal_code
from downledger.functions.hours import hours_double
from downledger.operators.dims import terminal_directory
from downledger.operators.evidence import coded_transactions, interval_evidence
from downledger.operators.neighbors import running_sums, time_bucket, with_neighbor
from downledger.params import RunParams
from downledger.plans.close import DEFAULT, outages_df
from downledger.plans.reports import effective_marketer_timeline
from downledger.plans.service import by_billing_month, state_intervals
from downledger.session import cut_lineage
from downledger.sources.tables import Tables

DAY = 86400


def downtime_accounting(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Down hours per month by fate: chargeable, or the first reason why they are not.

    In order: the terminal is unregistered, the outage is short, the terminal has no code,
    transactions contradict the outage from this month on, no contract is in force.  A terminal
    registered more than once counts with its smallest code.  The months' hours add
    up to all down hours, and time under several contracts counts once.
    """
    t = Tables(spark, data_dir)
    down = state_intervals(t, params).where(F.col("status") == params.down_code).select("terminal_id", "start_ts", "end_ts").distinct()
    codes = terminal_directory(t.terminals, t.profiles).groupBy("terminal_id").agg(F.min("terminal_code").alias("terminal_code"), F.lit(True).alias("registered"))
    ids = ["terminal_id", "start_ts", "end_ts"]
    evidence = coded_transactions(t.transactions, params.horizon, params.horizon)
    seen = interval_evidence(down.join(codes, "terminal_id", "left"), evidence, ids)
    parts = by_billing_month(seen.withColumns({"from_ts": F.col("start_ts"), "to_ts": F.col("end_ts")}), "from_ts", "to_ts")
    reason = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(seconds_between(F.col("start_ts"), F.col("end_ts")) < params.min_hours * 3600, "short")
        .when(F.col("terminal_code").isNull(), "no_code")
        .when(F.col("last_tx_ts") >= F.col("from_ts"), "transactions")
    )
    parts = cut_lineage(parts.select("terminal_id", "terminal_code", "month_label", "from_ts", "to_ts", reason.alias("reason")))
    length = seconds_between(F.col("from_ts"), F.col("to_ts"))

    # The timeline's pieces never overlap, so the time they share with an outage is covered once.
    cares = by_billing_month(effective_marketer_timeline(spark, data_dir, params), "from_ts", "to_ts")
    cares = cares.select("terminal_code", "month_label", F.col("from_ts").alias("care_from"), F.col("to_ts").alias("care_to"))
    shared = seconds_between(F.greatest("from_ts", "care_from"), F.least("to_ts", "care_to"))
    open_parts = parts.where(F.col("reason").isNull())
    covered = open_parts.join(cares, ["terminal_code", "month_label"]).withColumn("covered", shared).where("covered > 0")
    covered = covered.groupBy("terminal_id", "month_label").agg(F.sum("covered").alias("covered"))
    totals = open_parts.groupBy("terminal_id", "month_label").agg(F.sum(length).alias("seconds")).join(covered, ["terminal_id", "month_label"], "left")
    charged = F.coalesce("covered", F.lit(0))
    fates = F.array(
        F.struct(F.lit("chargeable").alias("fate"), charged.alias("seconds")),
        F.struct(F.lit("no_contract").alias("fate"), (F.col("seconds") - charged).alias("seconds")),
    )
    judged = totals.select("terminal_id", "month_label", F.explode(fates).alias("f")).select("terminal_id", "month_label", "f.*")
    barred = parts.where(F.col("reason").isNotNull()).groupBy("terminal_id", "month_label", F.col("reason").alias("fate")).agg(F.sum(length).alias("seconds"))
    # One row per terminal, month and fate by now, so terminals are counted as rows.
    rows = judged.unionByName(barred).where("seconds > 0").groupBy("month_label", "fate")
    return rows.agg(F.count(F.lit(1)).alias("terminals"), hours_double(F.sum("seconds")).alias("hours"))


def site_outages(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Times of at least ``min_hours`` when all terminals at one network address were down.

    A site needs two observed terminals.  Their changes are summed per site and instant
    and accumulated day by day, so a site with very many terminals is shared among tasks.
    A terminal is observed from its first state to the run time, so those observed at
    the end of a site's outage are all that were observed during it.
    """
    t = Tables(spark, data_dir)
    sites = terminal_directory(t.terminals, t.profiles).where(F.col("network_address").isNotNull()).select("terminal_id", "network_address").distinct()
    states = state_intervals(t, params).where(F.col("end_ts") > F.col("start_ts")).select("terminal_id", "start_ts", "end_ts", "status")

    def change(ts: str, sign: int):
        is_down = (F.coalesce("status", F.lit(0)) == params.down_code).cast("int")
        return F.struct(F.col(ts).alias("at"), F.lit(sign).alias("observed"), (is_down * sign).alias("down"))

    changes = states.join(sites, "terminal_id").select("network_address", F.explode(F.array(change("start_ts", 1), change("end_ts", -1))).alias("c"))
    steps = changes.select("network_address", "c.*").groupBy("network_address", "at").agg(F.sum("observed").alias("observed"), F.sum("down").alias("down"))
    steps = cut_lineage(steps.where("observed <> 0 OR down <> 0").withColumn("day", time_bucket(F.col("at"), DAY)))
    site = ["network_address"]
    curve = running_sums(steps, site, "day", "at", ["observed", "down"])
    curve = curve.withColumn("all_down", (F.col("observed") >= 2) & (F.col("observed") == F.col("down")))
    turns = with_neighbor(curve, site, "day", ["at"], ["all_down", "observed"], keys_never_null=True)
    turns = cut_lineage(turns.where(F.col("all_down") != F.coalesce("prev_all_down", F.lit(False))).select(*site, "day", "at", "all_down", "prev_observed"))
    spans = with_neighbor(turns, site, "day", ["at"], ["at", "prev_observed"], "next", "next_", keys_never_null=True).where("all_down")
    seconds = seconds_between(F.col("at"), F.col("next_at"))
    return spans.where(seconds >= params.min_hours * 3600).select(
        *site, F.col("at").alias("from_ts"), F.col("next_at").alias("to_ts"), F.col("next_prev_observed").alias("terminals"), hours_double(seconds).alias("hours")
    )


def _cares(timeline: DataFrame) -> DataFrame:
    """Spans during which one marketer holds a terminal code without a break."""
    w = Window.partitionBy("terminal_code").orderBy("from_ts")
    goes_on = F.lag("marketer_id").over(w).eqNullSafe(F.col("marketer_id")) & F.lag("to_ts").over(w).eqNullSafe(F.col("from_ts"))
    numbered = timeline.withColumn("begins", (~goes_on).cast("int")).withColumn("care", F.sum("begins").over(w))
    return numbered.groupBy("terminal_code", "marketer_id", "care").agg(F.min("from_ts").alias("care_from"), F.max("to_ts").alias("care_to")).drop("care")


def marketer_repair_speed(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Share of each marketer's outages that last longer than the tariff's limits (Kaplan-Meier).

    An outage belongs to the marketer in charge when it starts.  One that is still open,
    or outlasts the marketer's care, counts as unrepaired for the time it was watched.
    Times beyond the last limit are counted together, so a marketer has at most
    one row per second up to that limit, however many outages it has.
    """
    outages = outages_df(Tables(spark, data_dir), params).select(terminal_code(F.col("serial")).alias("terminal_code"), "start_ts", "end_ts", "end_status")
    month = 30 * DAY
    last_instant = F.timestamp_add("SECOND", F.lit(-1), F.col("care_to"))
    cares = _cares(effective_marketer_timeline(spark, data_dir, params)).withColumn(
        "bucket", F.explode(F.sequence(time_bucket(F.col("care_from"), month), time_bucket(last_instant, month)))
    )
    held = outages.withColumn("bucket", time_bucket(F.col("start_ts"), month)).join(cares, ["terminal_code", "bucket"])
    held = held.where((F.col("care_from") <= F.col("start_ts")) & (F.col("start_ts") < F.col("care_to")))

    limits = [params.tariff[0][0], *(upper for _, upper, _, _ in params.tariff)]
    still_open = (F.col("end_ts") == lit_ts(params.as_of)) & F.col("end_status").eqNullSafe(F.lit(params.down_code))
    watched = F.least(seconds_between(F.col("start_ts"), F.least("end_ts", "care_to")), F.lit(limits[-1] * 3600 + 1))
    repaired = (F.col("care_to") >= F.col("end_ts")) & ~still_open
    lengths = held.groupBy("marketer_id", watched.alias("seconds")).agg(F.count(F.lit(1)).alias("outages"), F.count_if(repaired).alias("repaired"))
    at_risk = F.sum("outages").over(Window.partitionBy("marketer_id").orderBy(F.desc("seconds")))
    lasting = lengths.withColumn("lasting", 1 - F.col("repaired") / at_risk)

    def within(column: str, limit: int):
        return F.when(F.col("seconds") <= limit * 3600, F.col(column))

    each = [
        F.struct(
            F.lit(limit).alias("limit_hours"),
            F.sum("outages").alias("outages"),
            F.coalesce(F.sum(within("repaired", limit)), F.lit(0)).alias("repaired"),
            F.coalesce(F.product(within("lasting", limit)), F.lit(1.0)).alias("still_down"),
        )
        for limit in limits
    ]
    return lasting.groupBy("marketer_id").agg(F.array(*each).alias("limits")).select("marketer_id", F.inline("limits"))
