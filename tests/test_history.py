"""Stored history across runs, long chains and strict patterns."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from downledger.functions.calendar import parse_persian
from downledger.operators.graph import connected_components
from downledger.operators.markov import cesaro_limit
from downledger.params import RunParams
from downledger.plans import close, streams
from downledger.sources import sinks
from tests.helpers import at, profiles, readings, requests, terminals, transactions, write_folder

DDL = "value int, month_key int"


def stored(spark, name):
    return sorted((r.value, r.month_key) for r in spark.table(name).collect())


def test_replaced_partitions_leave_the_others(spark):
    rows = spark.createDataFrame([(1, 140104), (2, 140105)], DDL)
    sinks.replace_partitions(rows, "t_history", "month_key", [140104, 140105], DDL)
    sinks.replace_partitions(spark.createDataFrame([(3, 140105)], DDL), "t_history", "month_key", [140105], DDL)
    assert stored(spark, "t_history") == [(1, 140104), (3, 140105)]
    sinks.replace_partitions(spark.createDataFrame([], DDL), "t_history", "month_key", [140105], DDL)
    assert stored(spark, "t_history") == [(1, 140104)]
    sinks.delete_partitions(spark, "t_history", "month_key", [140104, 140109])
    assert stored(spark, "t_history") == []


@pytest.fixture(scope="module")
def two_months(spark):
    """One terminal, down for 40 hours in each of two billed months and under contract throughout."""
    fourth, fifth = dt.datetime(2022, 6, 25), dt.datetime(2022, 7, 27)
    log = [(1, at(0), 0), (1, fourth, 98), (1, at(40, fourth), 0), (1, fifth, 98), (1, at(40, fifth), 0)]
    return write_folder(
        {
            "status_reading": readings(spark, log),
            "pos_terminal": terminals(spark, [(1, "A0012345", "10.0.0.1", 1)]),
            "terminal_profile": profiles(spark),
            "acq_transaction": transactions(spark, []),
            "contract_request": requests(spark, [(1, "12345", 7, "1400/01/01 00:00:00", None)]),
        }
    )


def test_closing_a_month_keeps_earlier_months(spark, two_months):
    fourth = RunParams(billed_month="1401/4", purge_months=("1401/5",))
    fifth = RunParams(billed_month="1401/5", purge_months=("1401/6",), period_start=dt.datetime(2022, 7, 23))
    penalties = [close.monthly_penalty(spark, two_months, p).collect() for p in (fourth, fifth)]
    assert [[(r.month_label, r.hours) for r in rows] for rows in penalties] == [[("1401/4", 40.0)], [("1401/5", 40.0)]]

    def tables():
        return [
            sorted(tuple(map(str, r)) for r in spark.table(name).collect() if r.terminal_code == 12345)
            for name in (close.PENALTY_TABLE, close.FACT_TABLE)
        ]

    both = tables()
    assert len(both[0]) == 2 and len(both[1]) == 2
    close.monthly_penalty(spark, two_months, fifth)
    assert tables() == both
    close.delete_fact_months(spark, two_months, fifth.with_(purge_months=("1401/5",)))
    assert [row[1] for row in tables()[1]] == ["1401/4"]


def test_ingest_keeps_other_days_and_returns_its_own(spark):
    folders = [write_folder({"status_reading": readings(spark, [(5, at(24 * day), 0)])}) for day in (700, 701)]
    loads = [streams.ingest_status_log(spark, folder).count() for folder in folders]
    assert loads == [1, 1]
    days = [at(24 * day).date() for day in (700, 701)]
    assert spark.table(streams.READING_TABLE).where(F.col("reading_day").isin(days)).count() == 2


def test_a_chain_of_300_nodes_is_one_component(spark):
    links = spark.createDataFrame([(n, k) for k in range(300) for n in (k, k + 1)], "node long, key long")
    found = connected_components(links).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def test_a_trailing_newline_is_no_date(spark):
    row = spark.createDataFrame([("1400/01/01 00:00:00\n",), ("1400/01/01 00:00:00",)], "t string")
    assert [r[0] for r in row.select(parse_persian(F.col("t"))["valid"]).collect()] == [False, True]


def test_steady_state_with_two_closed_classes_is_exact():
    counts = np.array([[1.0, 1, 1, 0, 0], [0, 1, 3, 0, 0], [0, 5, 2, 0, 0], [1, 0, 0, 2, 3], [0, 0, 0, 0, 7]])
    p = counts / counts.sum(1, keepdims=True)
    shares = cesaro_limit(counts)
    assert np.allclose(shares @ p, shares, rtol=1e-6)
    absorbed = np.linalg.solve(np.eye(2) - p[np.ix_([0, 3], [0, 3])], p[[0, 3], 4])
    assert shares[4] == pytest.approx((1 + absorbed.sum()) / 5, rel=1e-6)
