import datetime as dt

from pyspark.sql import functions as F

from downledger.operators.contracts import attribute_outages, contract_periods
from downledger.operators.evidence import interval_evidence, outage_transaction_counts, silent_outages
from downledger.params import RunParams
from tests.helpers import at, requests, transactions

BASE = dt.datetime(2022, 7, 1)


def _outages(spark, rows):
    return spark.createDataFrame(
        rows, "terminal_id long, terminal_code string, start_ts timestamp_ntz, end_ts timestamp_ntz, end_status int"
    )


def test_transaction_endpoints(spark):
    s, e = BASE.replace(hour=10), BASE.replace(hour=14)
    cases = {
        1: [s],
        2: [e],
        3: [s - dt.timedelta(seconds=1)],
        4: [e + dt.timedelta(seconds=1)],
        5: [],
    }
    outs = [(i, "5000" + str(i), s, e, 0) for i in cases] + [(9, None, s, e, 0)]
    tx = [(t, "5000" + str(i), "PURCHASE", None) for i, ts in cases.items() for t in ts]
    tx += [(s.replace(hour=12), "50099", "PURCHASE", None), (s.replace(hour=12), "50001", "BALANCE", None)]
    o = _outages(spark, outs).withColumn("hours", F.lit(None))
    ptx = transactions(spark, tx).withColumnRenamed("terminal", "terminal_code")
    counted = {r.terminal_id: r.tx_count for r in outage_transaction_counts(o, ptx).collect()}
    assert counted == {1: 2, 2: 1, 3: 0, 4: 0, 5: 0, 9: 0}
    silent = {r.terminal_id for r in silent_outages(outage_transaction_counts(o, ptx)).collect()}
    assert silent == {3, 4, 5}


def test_evidence_is_brute_force_count(spark):
    import random

    rng = random.Random(3)
    outs, tx = [], []
    for i in range(60):
        s = BASE + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20))
        e = s + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 6))
        outs.append((i, f"{rng.randrange(5):05d}", s, e, 0))
    for _ in range(800):
        t = BASE + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 28))
        tx.append((t, f"{rng.randrange(6):05d}", "PURCHASE", None))
        if rng.random() < 0.1:
            tx.append(tx[-1])
    got = {r.terminal_id: r.tx_count for r in interval_evidence(
        _outages(spark, outs), transactions(spark, tx).withColumnRenamed("terminal", "terminal_code"), ["terminal_id"]
    ).collect()}
    for i, code, s, e, _ in outs:
        assert got[i] == sum(1 for t, c, _, _ in tx if c == code and s <= t <= e)


def _periods(spark, rows):
    return spark.createDataFrame(
        rows, "request_id long, terminal_code string, marketer_id long, start_ts timestamp_ntz, end_ts timestamp_ntz"
    )


ATTRIBUTION = [
    ((12, 18), [("IN", 12, 18)], [("IN", 12, 18)]),
    ((5, 15), [("cur", 10, 15)], [("cur", 10, 15)]),
    ((5, 20), [("cur", 10, 20)], [("cur", 10, 20)]),
    ((15, 25), [("pre", 15, 20)], [("pre", 15, 20)]),
    ((10, 25), [("pre", 10, 20)], [("pre", 10, 20)]),
    ((15, 20), [("IN", 15, 20), ("pre", 15, 20)], [("IN", 15, 20)]),
    ((5, 25), [], [("span", 10, 20)]),
    ((5, 10), [], []),
    ((20, 25), [], []),
]


def test_overlap_cases(spark):
    periods = _periods(spark, [(1, "50001", 7, at(10, BASE), at(20, BASE))])
    for (s, e), legacy, complete in ATTRIBUTION:
        o = _outages(spark, [(1, "50001", at(s, BASE), at(e, BASE), 0)])
        for flag, want in ((False, legacy), (True, complete)):
            got = attribute_outages(o, periods, complete=flag).collect()
            assert sorted((r.tag, r.seg_start, r.seg_end) for r in got) == sorted(
                (t, at(a, BASE), at(b, BASE)) for t, a, b in want
            ), (s, e, flag)


def test_contract_periods_rules(spark):
    rows = [
        (1, "50001", 1, "1401/01/01 00:00:00", None),
        (2, "50001", 999, "1401/02/01 00:00:00", None),  # not chargeable: removed before the next-request lookup
        (3, "50001", 2, "1401/03/01 00:00:00", None),
        (4, "50002", 3, "1401/03/01 00:00:00", "1401/02/01 00:00:00"),  # inverted, kept
        (5, "50002", None, "1401/03/01 00:00:00", None),
        (6, "50003", 4, "1401/07/31 00:00:00", None),  # impossible date: quarantined
        (7, "50003", 5, "1401/08/01 00:00:00", None),
    ]
    p = RunParams(as_of=dt.datetime(2022, 12, 22))
    got = {r.request_id: (r.start_ts, r.end_ts) for r in contract_periods(requests(spark, rows), p).collect()}
    assert set(got) == {1, 3, 4, 7}
    assert got[1] == (dt.datetime(2022, 3, 21), dt.datetime(2022, 5, 22))
    assert got[3][1] == dt.datetime(2022, 12, 22, 0, 0, 1)
    assert got[4] == (dt.datetime(2022, 5, 22), dt.datetime(2022, 4, 21))
    assert got[7][1] == dt.datetime(2022, 12, 22, 0, 0, 1)
