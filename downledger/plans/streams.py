"""Streaming jobs and the batch ingest of the monitoring log.

Each streaming job reads the raw table folder as a file stream, processes all
available input (``availableNow``) and returns its final table as a batch
DataFrame.  Progress lives in a checkpoint under ``spark.checkpoint.dir``;
calling a job again resumes from it, so the final table is the same however
often the job was stopped and restarted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downledger.functions.calendar import epoch_seconds, from_epoch_seconds, lit_ts, seconds_between
from downledger.functions.codes import collapse_status, terminal_code
from downledger.functions.hours import hours_double
from downledger.operators import outages as O
from downledger.operators import states as S
from downledger.operators.dims import terminal_directory
from downledger.params import RunParams
from downledger.plans.close import DEFAULT, outages_df
from downledger.sources import sinks
from downledger.sources.tables import STATUS_READING, Tables
from downledger.streaming.io import MergedTable, read_output, read_stream, run_to_end, stream_paths, terminal_bucket
from downledger.streaming.outages import CHANGES, from_micros, outage_changes

READING_TABLE = "dl_status_reading"
READING_QUARANTINE_TABLE = "dl_status_reading_quarantine"
READING_DDL = "terminal_id bigint, reading_ts timestamp_ntz, final_status int, logged_at timestamp_ntz, reading_day date"

READINGS_OUT = T.StructType(list(STATUS_READING.fields) + [T.StructField("reading_day", T.DateType())])


def _usable(late_after_logged: bool = True):
    ok = F.col("terminal_id").isNotNull() & F.col("reading_ts").isNotNull()
    if late_after_logged:
        ok = ok & (F.col("reading_ts") <= F.col("logged_at"))
    return F.coalesce(ok, F.lit(False))


def _reason():
    return (
        F.when(F.col("terminal_id").isNull(), F.lit("missing terminal_id"))
        .when(F.col("reading_ts").isNull(), F.lit("missing reading_ts"))
        .otherwise(F.lit("reading_ts after logged_at"))
    )


def split_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable readings with their day, and unusable ones with a reason."""
    good = readings.where(_usable()).withColumn("reading_day", F.to_date("reading_ts"))
    return good, readings.where(~_usable()).withColumn("reason", _reason())


def store_readings(good: DataFrame) -> None:
    """Replace the stored days that ``good`` has readings of."""
    sinks.write_partitions(good, READING_TABLE, "reading_day", READING_DDL)


def ingest_status_log(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Load the monitoring log with its schema into a table partitioned by reading day.

    Unusable rows (no terminal, no time, or a reading time after its arrival)
    go to a quarantine table with a reason.  Days present in the load replace
    the stored days, so loading the same input again leaves the same table, and
    other stored days stay.  Returns the rows of this load.  Rows are gathered by
    day before the write, large days over several tasks, to avoid small files.
    """
    good, bad = split_readings(Tables(spark, data_dir).readings)
    sinks.replace_table(bad, READING_QUARANTINE_TABLE)
    store_readings(good.hint("rebalance", "reading_day"))
    return good.select("terminal_id", "reading_ts", "final_status", "logged_at", "reading_day")


def stream_status_ingest(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Append arriving readings to a day-partitioned table exactly once.

    Two file-sink queries share the source: usable rows partitioned by reading
    day, and rows without key or time in a quarantine folder.  The file sink's
    commit log makes each exactly-once across restarts.
    """
    ckpt, out = stream_paths(spark, "stream_status_ingest", data_dir)
    src = read_stream(spark, data_dir, "status_reading")
    keyed = F.col("terminal_id").isNotNull() & F.col("reading_ts").isNotNull()
    good = src.where(keyed).withColumn("reading_day", F.to_date("reading_ts"))
    bad = src.where(~keyed).withColumn("reason", _reason())
    run_to_end(good.writeStream.format("parquet").option("path", out).partitionBy("reading_day"), ckpt)
    run_to_end(bad.writeStream.format("parquet").option("path", out + "_quarantine"), ckpt + "_quarantine")
    return read_output(spark, out, READINGS_OUT)


LATEST = "terminal_id long, reading_ts timestamp_ntz, final_status int, logged_at timestamp_ntz"


def _latest_per_terminal(df: DataFrame) -> DataFrame:
    best = df.groupBy("terminal_id").agg(F.max(F.struct("reading_ts", "logged_at", "final_status")).alias("b"))
    return best.select("terminal_id", "b.reading_ts", "b.final_status", "b.logged_at")


def stream_latest_status(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Each terminal's latest reading by event time, upserted batch by batch.

    Each batch adds its latest row per terminal; the latest of them is the table's.
    """
    ckpt, out = stream_paths(spark, "stream_latest_status", data_dir)
    src = read_stream(spark, data_dir, "status_reading").where(F.col("terminal_id").isNotNull() & F.col("reading_ts").isNotNull())
    table = MergedTable(spark, out, LATEST, _latest_per_terminal)
    run_to_end(src.writeStream.foreachBatch(lambda batch, batch_id: table.add(_latest_per_terminal(batch), batch_id)), ckpt)
    return table.compact().select(
        "terminal_id",
        "reading_ts",
        "final_status",
        collapse_status(F.col("final_status"), params.down_above, params.down_code).alias("status"),
        "logged_at",
    )


LOG_SCHEMA = T.StructType(list(STATUS_READING.fields) + [T.StructField("bucket", T.IntegerType())])

def _append_log(spark: SparkSession, batch: DataFrame, log_path: str, batch_id: int) -> DataFrame:
    """Store a batch of readings in the bucketed log, idempotently per batch id."""
    rows = batch.withColumn("bucket", terminal_bucket()).withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(log_path)
    return rows.select("bucket").distinct()


def _stored_log(spark: SparkSession, log_path: str, touched: DataFrame) -> DataFrame:
    schema = T.StructType(list(LOG_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    return read_output(spark, log_path, schema).join(touched, on="bucket", how="left_semi").drop("batch_id")


def _last_change(df: DataFrame) -> DataFrame:
    """The row of the latest batch for each outage."""
    last = df.groupBy("terminal_id", "start_us").agg(F.max(F.struct("changed_in", "end_us", "end_status")).alias("c"))
    return last.select("terminal_id", "start_us", "c.end_us", "c.end_status", "c.changed_in")


def streamed_outages(changes: DataFrame) -> DataFrame:
    """``terminal_id, start_ts, end_ts, end_status`` of the outages that still stand."""
    start, end = from_micros(F.col("start_us")), from_micros(F.col("end_us"))
    return changes.where("end_us is not null").select("terminal_id", start.alias("start_ts"), end.alias("end_ts"), "end_status")


def run_outage_stream(
    spark: SparkSession, data_dir: str, name: str, params: RunParams, max_late_hours: int, then: Callable[[MergedTable, DataFrame, int], None] | None = None
) -> DataFrame:
    """Bring the outages of stream ``name`` up to date; ``terminal_id, start_ts, end_ts, end_status``.

    Each terminal's open state and recent readings live in Spark's keyed state, so a
    batch costs in proportion to its own rows.  It adds the outages that it opened,
    closed, changed or withdrew; an outage's latest row counts.  ``then`` may use the
    table, the changes and the batch's id after each batch, and must bear repetition.
    """
    ckpt, out = stream_paths(spark, name, data_dir)
    src = read_stream(spark, data_dir, "status_reading").where(F.col("terminal_id").isNotNull() & F.col("reading_ts").isNotNull())
    table = MergedTable(spark, out, CHANGES + ", changed_in long", _last_change)

    def step(changes: DataFrame, batch_id: int) -> None:
        table.add(changes.withColumn("changed_in", F.lit(batch_id).cast("long")), batch_id)
        if then:
            then(table, table.batch(batch_id), batch_id)

    run_to_end(outage_changes(src, params, max_late_hours).writeStream.outputMode("update").foreachBatch(step), ckpt)
    return streamed_outages(table.compact())


def stream_outage_detection(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, max_late_hours: int = 24) -> DataFrame:
    """Qualifying outages maintained from the stream, ignoring readings over a day late."""
    t = Tables(spark, data_dir)
    return O.described_outages(run_outage_stream(spark, data_dir, "stream_outage_detection", params, max_late_hours), t.terminals, t.profiles)


LAST_STATE = "terminal_id long, start_ts timestamp_ntz, status int, last_reading_ts timestamp_ntz, changed_in long"


def _last_state(df: DataFrame) -> DataFrame:
    last = df.groupBy("terminal_id").agg(F.max(F.struct("changed_in", "start_ts", "status", "last_reading_ts")).alias("s"))
    return last.select("terminal_id", "s.start_ts", "s.status", "s.last_reading_ts", "s.changed_in")


def stream_open_outages(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Terminals currently down for at least ``min_hours`` at the stream clock.

    Per batch, the last state of every touched terminal (its latest change point)
    is recomputed from the stored log and added to a table, together
    with the terminal's latest reading time.  The stream clock is the greatest
    reading time stored; the live list is read from the last states at that
    clock, so a terminal drops out as soon as a change point ends its outage.
    """
    ckpt, out = stream_paths(spark, "stream_open_outages", data_dir)
    log_path = out + "_log"
    src = read_stream(spark, data_dir, "status_reading").where(F.col("terminal_id").isNotNull() & F.col("reading_ts").isNotNull())
    table = MergedTable(spark, out, LAST_STATE, _last_state)
    far = params.with_(as_of=dt.datetime(9999, 12, 31))

    def step(batch: DataFrame, batch_id: int) -> None:
        touched = _append_log(spark, batch, log_path, batch_id)
        readings = _stored_log(spark, log_path, touched).drop("bucket")
        cps = S.status_change_points(S.seeded_status_log(readings, far), far)
        last = cps.groupBy("terminal_id").agg(
            F.max(F.struct("event_ts", "seed_rank", "logged_at", "status")).alias("c")
        )
        latest = readings.groupBy("terminal_id").agg(F.max("reading_ts").alias("last_reading_ts"))
        # terminals without a change point count for the clock
        rows = latest.join(last, on="terminal_id", how="left").select(
            "terminal_id",
            F.col("c.event_ts").alias("start_ts"),
            F.col("c.status").alias("status"),
            "last_reading_ts",
            F.lit(batch_id).cast("long").alias("changed_in"),
        )
        table.add(rows, batch_id)

    run_to_end(src.writeStream.foreachBatch(step), ckpt)
    states = table.compact()
    clock = states.agg(F.max("last_reading_ts").alias("clock"))
    t = Tables(spark, data_dir)
    d = terminal_directory(t.terminals, t.profiles).select("terminal_id", "serial", "profile_name")
    live = states.join(F.broadcast(clock), how="inner", on=F.lit(True))
    down = live.where(
        (F.col("status") == params.down_code)
        & (F.col("start_ts") <= F.col("clock"))
        & (seconds_between(F.col("start_ts"), F.col("clock")) >= params.min_hours * 3600)
    )
    return down.join(d, on="terminal_id").select(
        "terminal_id",
        "serial",
        "profile_name",
        F.col("start_ts").alias("down_since"),
        hours_double(seconds_between(F.col("start_ts"), F.col("clock"))).alias("hours_down"),
    )


HOURLY = "terminal_code string, window_start timestamp_ntz, tx_count long, amount_total decimal(28,2)"


def _hourly_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("terminal_code", "window_start").agg(
        F.sum("tx_count").alias("tx_count"), F.sum("amount_total").cast("decimal(28,2)").alias("amount_total")
    )


def stream_hourly_transactions(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Hourly transaction count and amount per terminal code, late rows included.

    Hours are clock hours of ``tx_ts`` itself, whatever the session's time zone.
    Each batch adds its own sums per hour, so late rows add to their hour.
    """
    ckpt, out = stream_paths(spark, "stream_hourly_transactions", data_dir)
    code = terminal_code(F.col("terminal"))
    hour = from_epoch_seconds(F.floor(epoch_seconds(F.col("tx_ts")) / 3600) * 3600)
    counted = F.lit(1).cast("long").alias("tx_count")
    src = read_stream(spark, data_dir, "acq_transaction").where(code.isNotNull())
    rows = src.select(code.alias("terminal_code"), hour.alias("window_start"), counted, F.col("amount").alias("amount_total"))
    table = MergedTable(spark, out, HOURLY, _hourly_totals)
    run_to_end(rows.writeStream.foreachBatch(lambda batch, batch_id: table.add(_hourly_totals(batch), batch_id)), ckpt)
    return table.compact().select(
        "terminal_code", "window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"), "tx_count", "amount_total"
    )


FIRST_READINGS = "terminal_id long, reading_ts timestamp_ntz, final_status int, first_logged_at timestamp_ntz, copies long"


def _first_arrivals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("terminal_id", "reading_ts", "final_status").agg(
        F.min("first_logged_at").alias("first_logged_at"), F.sum("copies").alias("copies")
    )


def stream_reading_dedup(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """One row per distinct reading with its first arrival and number of copies.

    A NULL status is a value of its own (grouping treats NULLs as equal).
    """
    ckpt, out = stream_paths(spark, "stream_reading_dedup", data_dir)
    src = read_stream(spark, data_dir, "status_reading").withColumnRenamed("logged_at", "first_logged_at").withColumn("copies", F.lit(1).cast("long"))
    table = MergedTable(spark, out, FIRST_READINGS, _first_arrivals)
    run_to_end(src.writeStream.foreachBatch(lambda batch, batch_id: table.add(_first_arrivals(batch), batch_id)), ckpt)
    return table.compact()


STAGED_TX = T.StructType(
    [
        T.StructField("tx_ts", T.TimestampNTZType()),
        T.StructField("terminal", T.StringType()),
        T.StructField("tx_type", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("terminal_code", T.StringType()),
    ]
)


def stream_transaction_staging(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Stage arriving transactions from the cut-off on, keyed by code, exactly once."""
    ckpt, out = stream_paths(spark, "stream_transaction_staging", data_dir)
    src = read_stream(spark, data_dir, "acq_transaction").where(F.col("tx_ts") >= lit_ts(params.stage_from))
    staged = src.withColumn("terminal_code", terminal_code(F.col("terminal")))
    run_to_end(staged.writeStream.format("parquet").option("path", out), ckpt)
    return read_output(spark, out, STAGED_TX)


def late_data_outage_diff(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, max_late_hours: int = 24) -> DataFrame:
    """Outages that change when readings arriving over a day late are ignored.

    The cut-off side is the streaming detector's final result, computed here in
    batch over the same accepted readings.
    """
    t = Tables(spark, data_dir)
    batch = outages_df(t, params).select("terminal_id", "start_ts", F.col("end_ts").alias("batch_end"))
    accept = F.col("logged_at") <= F.timestamp_add("SECOND", F.lit(max_late_hours * 3600), F.col("reading_ts"))
    streamed = O.outage_report(t.readings.where(accept), t.terminals, t.profiles, params).select(
        "terminal_id", "start_ts", F.col("end_ts").alias("stream_end")
    )
    both = batch.join(streamed, on=["terminal_id", "start_ts"], how="full_outer")
    change = (
        F.when(F.col("stream_end").isNull(), F.lit("only_batch"))
        .when(F.col("batch_end").isNull(), F.lit("only_stream"))
        .when(F.col("batch_end") != F.col("stream_end"), F.lit("end_differs"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull())
