"""Streams fed in several batches, stopped in between, give the batch results."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from downledger.operators.outages import outage_report
from downledger.plans import streams
from downledger.streaming.io import MergedTable
from tests.helpers import profiles, readings, terminals, transactions, write_folder

H = dt.datetime(2021, 3, 21)


def busy_log(seed, n=1500):
    """Readings of four terminals around the horizon, some late, repeated or unreadable, in order of arrival."""
    pick, rows, now = random.Random(seed), [], H - dt.timedelta(days=3)
    for _ in range(n):
        now += dt.timedelta(seconds=pick.choice([0, 60, 600, 3600]))
        late = dt.timedelta(hours=pick.choice([0, 0, 0, 0, 1, 5, 23, 24, 30]))
        rows.append((pick.randint(1, 4), now - late, pick.choice([0, 0, 95, 98, 98, 98, None]), now))
    rows += [(5, H, 98, H), (5, H, 0, H), (5, H + dt.timedelta(hours=4), 99, H + dt.timedelta(hours=4))]
    return sorted(rows, key=lambda row: row[3])


def append(spark, folder, rows):
    readings(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/status_reading.parquet")


@pytest.mark.parametrize("seed", [1, 2])
def test_outages_over_several_batches_equal_the_batch_report(spark, seed):
    log = busy_log(seed)
    folder = write_folder({"pos_terminal": terminals(spark, [(i, f"T5000{i}", None, 1) for i in range(1, 6)]), "terminal_profile": profiles(spark)})
    register, models = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("pos_terminal", "terminal_profile"))
    for start in range(0, len(log), 400):
        append(spark, folder, log[start : start + 400])
        found = streams.stream_outage_detection(spark, folder)  # stops after its batch and goes on next time
        accepted = [row for row in log[: start + 400] if row[3] - row[1] <= dt.timedelta(hours=24)]
        expected = outage_report(readings(spark, accepted), register, models)
        assert found.columns == expected.columns
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))


def test_views_over_several_batches(spark):
    log = busy_log(3, 300)
    folder = write_folder({})
    for start in range(0, len(log), 120):
        append(spark, folder, log[start : start + 120])
        latest, first = streams.stream_latest_status(spark, folder), streams.stream_reading_dedup(spark, folder)
    expected = {}
    for terminal, at, status, logged in log:
        expected[terminal] = max(expected.get(terminal, (H.min,)), (at, logged, -1 if status is None else status))
    assert {r.terminal_id: (r.reading_ts, r.logged_at, -1 if r.final_status is None else r.final_status) for r in latest.collect()} == expected
    assert {(r.terminal_id, r.reading_ts, r.final_status): r.copies for r in first.collect()} == Counter(row[:3] for row in log)


def test_hours_do_not_depend_on_the_time_zone(spark):
    rows = [(dt.datetime(2021, 3, 22, 0, 30), "50001", "TOPUP", None), (dt.datetime(2021, 3, 22, 0, 59, 59), "50001", "TOPUP", None)]
    folder = write_folder({"acq_transaction": transactions(spark, rows)})
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tehran")
    try:
        (found,) = streams.stream_hourly_transactions(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (found.window_start, found.window_end, found.tx_count) == (dt.datetime(2021, 3, 22), dt.datetime(2021, 3, 22, 1), 2)


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "k long, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    assert table.rows().count() == table.compact().count() == 0
    batch = spark.createDataFrame([(1, 2), (2, 3)], "k long, n long")
    for batch_id in (0, 0, 1, 1):
        table.add(batch, batch_id)
    assert sorted(map(tuple, table.rows().collect())) == [(1, 4), (2, 6)]
    table.compact()
    table.add(batch.limit(1), 2)
    assert sorted(map(tuple, table.compact().collect())) == sorted(map(tuple, table.compact().collect())) == [(1, 6), (2, 6)]
