"""Alerts appear while an outage goes on and follow later readings."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from downledger.operators.outages import outage_report
from downledger.plans import alerts
from downledger.sources.tables import Tables
from tests.helpers import profiles, readings, requests, terminals, write_folder

D = dt.datetime


def test_alerts_follow_the_readings(spark):
    register = terminals(spark, [(1, "T50001", None, 1), (2, "T50002", None, 1)])
    asked = requests(spark, [(1, "50001", 7, "1400/01/01 00:00:00", None), (2, "50001", 8, "1401/02/02 00:00:00", None)])
    folder = write_folder({"pos_terminal": register, "terminal_profile": profiles(spark), "contract_request": asked})

    def after(*rows):
        readings(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/status_reading.parquet")
        found = alerts.stream_allowance_alerts(spark, folder).collect()
        return {(r.terminal_id, r.month_label): (r.used_up_at, r.marketer_id, r.total_hours) for r in found}

    # down from 20 April 2022 (1401/1/31), 12 hours before the month ends
    going_on = after((1, D(2021, 3, 1), 0), (2, D(2021, 3, 1), 0), (1, D(2022, 4, 1), 0), (2, D(2022, 4, 1), 0), (1, D(2022, 4, 20, 12), 95), (2, D(2022, 4, 20, 12), 95))
    assert (1, "1401/1") not in going_on and going_on[1, "1401/2"][:2] == (D(2022, 4, 22), 8) and going_on[2, "1401/2"][:2] == (D(2022, 4, 22), None)
    assert (1, "1401/9") in going_on
    # terminal 2 recovers after exactly 24 hours of the new month, terminal 1 an hour later
    assert after((2, D(2022, 4, 22), 0), (1, D(2022, 4, 22, 1), 0)) == {(1, "1401/2"): (D(2022, 4, 22), 8, pytest.approx(25.0))}
    # a late reading shows that terminal 1 was up for a while
    assert after((1, D(2022, 4, 21, 12), 0, D(2022, 4, 22, 2)), (1, D(2022, 4, 21, 14), 95, D(2022, 4, 22, 2))) == {}


def test_alerts_equal_a_plain_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = Tables(spark, folder)
    accepted = t.readings.where(F.col("logged_at") <= F.col("reading_ts") + F.expr("INTERVAL 24 HOURS"))
    outages = outage_report(accepted, t.terminals, t.profiles).toPandas()
    expected = {}
    # month starts of 1400/1 to 1401/10: 31 days up to month 6, then 30, and 29 in month 12 of 1400
    start = D(2021, 3, 21)
    for i in range(21):
        end = start + dt.timedelta(days=31 if i % 12 < 6 else 29 if i == 11 else 30)
        for terminal, rows in outages.groupby("terminal_id"):
            parts = sorted((max(r.start_ts, start), min(r.end_ts, end)) for r in rows.itertuples() if r.start_ts < end and r.end_ts > start)
            left, used_up = dt.timedelta(hours=24), None
            for a, b in parts:
                if used_up is None and b - a >= left:
                    used_up = a + left
                left -= b - a
            if left < dt.timedelta(0):
                expected[terminal, f"{1400 + i // 12}/{i % 12 + 1}"] = used_up, round(24 - left / dt.timedelta(hours=1), 6)
        start = end
    found = alerts.stream_allowance_alerts(spark, folder).collect()
    assert {(r.terminal_id, r.month_label): (r.used_up_at, round(r.total_hours, 6)) for r in found} == expected and len(found) == len(expected)
