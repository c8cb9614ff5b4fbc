import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from downledger.operators.neighbors import time_bucket, with_neighbor
from downledger.operators.outages import outage_report
from downledger.params import RunParams
from tests.helpers import H, at, profiles, readings, terminals

PARAMS = RunParams(as_of=at(100))

# (readings as (hour from the horizon, status), expected outages as (start hour, end hour))
GOLDEN = [
    ([(-5, 95), (4, 0)], [(0, 4)]),
    ([(-5, 0), (1, 91), (2, 99), (4, 0)], [(1, 4)]),
    ([(-5, 0), (1, 95), (3, 0)], []),
    ([(-5, 0), (1, 90), (9, 0)], []),
    ([(-5, 0), (10, 95)], [(10, 100)]),
    ([(1, 95), (9, 0)], []),
    ([(-5, 95), (0, 0)], []),
    ([(-5, 0), (1, 95), (2, None), (3, 0)], [(1, 100)]),
]


def test_golden_outages(spark):
    rows, regs, expected = [], [], set()
    for i, (reads, outs) in enumerate(GOLDEN):
        tid = 100 + i
        regs.append((tid, f"T{50000 + i}", None, 1))
        rows += [(tid, at(h), s) for h, s in reads]
        expected |= {(tid, at(a), at(b)) for a, b in outs}
    got = outage_report(readings(spark, rows), terminals(spark, regs), profiles(spark), PARAMS)
    assert {(r.terminal_id, r.start_ts, r.end_ts) for r in got.collect()} == expected


def test_hours_and_persian_columns(spark):
    rows = [(1, at(-5), 0), (1, at(1), 95), (1, at(4, H) + dt.timedelta(seconds=36), 0)]
    got = outage_report(readings(spark, rows), terminals(spark, [(1, "AB12345", None, 1)]), profiles(spark), PARAMS).first()
    assert str(got.hours) == "3.0100000000000"
    assert got.start_persian == "1400/01/01 01:00:00"
    assert got.end_persian == "1400/01/01 04:00:36"
    assert (got.serial, got.profile_name, got.end_status) == ("AB12345", "Desk", 0)


def test_unknown_terminal_or_profile_dropped(spark):
    rows = [(1, at(-5), 95), (2, at(-5), 95), (3, at(-5), 95), (1, at(9), 0), (2, at(9), 0), (3, at(9), 0)]
    regs = [(1, "S0001", None, 1), (2, "S0002", None, 99)]
    got = outage_report(readings(spark, rows), terminals(spark, regs), profiles(spark), PARAMS)
    assert [r.terminal_id for r in got.collect()] == [1]


def test_keep_first_adds_opening_state(spark):
    rows = [(7, at(1), 95), (7, at(9), 0)]
    regs = [(7, "S0007", None, 1)]
    legacy = outage_report(readings(spark, rows), terminals(spark, regs), profiles(spark), PARAMS)
    kept = outage_report(readings(spark, rows), terminals(spark, regs), profiles(spark), PARAMS, keep_first=True)
    assert legacy.count() == 0
    assert [(r.start_ts, r.end_ts) for r in kept.collect()] == [(at(1), at(9))]


def test_bucketed_neighbor_equals_plain_window(spark):
    rng = random.Random(7)
    rows = []
    for tid in range(1, 6):
        n = 400 if tid == 1 else 30
        for _ in range(n):
            ts = H + dt.timedelta(seconds=rng.randrange(0, 40 * 86400))
            rows.append((tid, ts, rng.choice([0, 60, 95, None])))
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, v int").withColumn("id", F.monotonically_increasing_id())
    for direction, fn in (("prev", F.lag), ("next", F.lead)):
        got = with_neighbor(df, ["k"], time_bucket(F.col("ts"), 3600), ["ts", "id"], ["v", "id"], direction, "n_")
        w = Window.partitionBy("k").orderBy("ts", "id")
        want = df.withColumn("w_id", fn("id").over(w)).withColumn("w_v", fn("v").over(w))
        joined = got.join(want.select("id", "w_id", "w_v"), on="id")
        bad = joined.where(
            (F.col("n_exists") != F.col("w_id").isNotNull())
            | ~F.col("n_id").eqNullSafe(F.col("w_id"))
            | ~F.col("n_v").eqNullSafe(F.col("w_v"))
        )
        assert joined.count() == len(rows)
        assert bad.count() == 0
