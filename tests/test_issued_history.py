"""Issued bills against single closes over only what was known then, and the service levels against brute force."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from downledger.functions.calendar import lit_ts
from downledger.operators.billing import PENALTY_COLUMNS
from downledger.params import RunParams, ts
from downledger.plans import close, history, reports, service
from downledger.sources.tables import Tables
from tests.helpers import readings, requests, write_folder


def bag(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect())


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def issued(spark, folder):
    return history.penalty_history(spark, folder, prefix="t_issued").cache()


def known_at(spark, folder, moment):
    """The raw tables as a close at ``moment`` finds them."""
    t, at = Tables(spark, folder), lit_ts(moment)
    late = t.filings.where(F.col("filed_at") >= at)
    return write_folder(
        {
            "status_reading": t.readings.where(F.col("logged_at") < at),
            "pos_terminal": t.terminals,
            "terminal_profile": t.profiles,
            "acq_transaction": t.transactions.where(F.col("tx_ts") < at),
            "contract_request": t.requests.join(late, "request_id", "left_anti").select(t.requests.columns),
        }
    )


def test_rebilling_and_closing_again_touch_one_month(spark, folder, issued):
    before, t = bag(issued), Tables(spark, folder)
    history.close_months(t, "1400/5", "1400/5", "t_issued")
    assert bag(spark.table("t_issued_penalty").select(PENALTY_COLUMNS)) == before
    history.rebill_month(t, "t_issued")
    after = bag(spark.table("t_issued_penalty").select(PENALTY_COLUMNS))
    restated = bag(close.penalty_df(t).select(PENALTY_COLUMNS))
    assert after == Counter({row: n for row, n in before.items() if row[1] != "1401/4"}) + restated


def test_adjustments_turn_issued_into_restated(spark, folder, issued):
    notes = {tuple(r)[:3]: r for r in history.penalty_adjustments(spark, folder).collect()}
    sides = [{tuple(r)[:3]: r.penalty for r in df.collect()} for df in (issued, reports.backfill_df(Tables(spark, folder)))]
    for key in sides[0].keys() | sides[1].keys():
        old, new = (side.get(key, 0.0) for side in sides)
        if old is None or new is None:
            assert notes.pop(key).adjustment is None
        elif round(new - old, 2):
            assert notes.pop(key).adjustment == pytest.approx(new - old, abs=0.01)
    assert not notes


def test_concurrent_outages_is_the_step_curve(spark, folder):
    outages = close.outages_df(Tables(spark, folder)).select("start_ts", "end_ts").collect()
    curve = sorted(service.concurrent_outages(spark, folder).collect())
    assert (curve[0].from_ts, curve[-1].to_ts) == (dt.datetime(2021, 3, 21), dt.datetime(2022, 12, 22))
    assert all(a.to_ts == b.from_ts and a.terminals_down != b.terminals_down for a, b in zip(curve, curve[1:]))
    for step in curve[:: max(1, len(curve) // 200)]:
        assert step.terminals_down == sum(o.start_ts <= step.from_ts < o.end_ts for o in outages)


def test_lost_sales_estimate(spark, folder):
    t, as_of, hour = Tables(spark, folder), RunParams().as_of, dt.timedelta(hours=1)
    rows = service.lost_sales_estimate(spark, folder).collect()
    codes = {r.terminal_id: r.terminal_code for r in close.terminal_directory(spark, folder).collect()}
    assert len(rows) == sum(codes[r.terminal_id] is not None for r in close.outages_df(t).collect())
    terminal = Counter(r.terminal_id for r in rows).most_common(3)[-1][0]
    own = [r for r in rows if r.terminal_id == terminal]
    sales = [
        r for r in t.transactions.collect()
        if r.terminal and len(r.terminal) >= 5 and r.terminal[-5:] == codes[terminal] and r.tx_type.strip().upper() == "PURCHASE" and r.amount is not None
    ]
    first = service.state_intervals(t, RunParams()).where(F.col("terminal_id") == terminal).agg(F.min("start_ts")).first()[0]

    def clock(start, end):
        spent = [0.0] * 24
        while start < end:
            stop = min(end, start.replace(minute=0, second=0) + hour)
            spent[start.hour] += (stop - start) / hour
            start = stop
        return spent

    up, sold = clock(first, as_of), [0.0] * 24
    for o in own:
        up = [a - b for a, b in zip(up, clock(o.start_ts, o.end_ts))]
    for s in sales:
        if first <= s.tx_ts < as_of and not any(o.start_ts <= s.tx_ts < o.end_ts for o in own):
            sold[s.tx_ts.hour] += float(s.amount)
    for o in own:
        usual = sum(h * s / u for h, s, u in zip(clock(o.start_ts, o.end_ts), sold, up) if u > 1e-9)
        assert o.expected_amount == pytest.approx(usual)
        assert o.actual_amount == sum(s.amount for s in sales if o.start_ts <= s.tx_ts < o.end_ts)


def test_a_late_contract_without_outages_may_have_any_code(spark, folder):
    t = Tables(spark, folder)
    # made up for the test: a code that is no number, at a terminal that no bill covers
    request = requests(spark, [(-1, "no 1 ", 7, "1401/01/01 00:00:00", None)])
    filing = t.filings.limit(1).select(F.lit(-1).cast("long").alias("request_id"), F.lit(dt.datetime(2022, 8, 1)).cast("timestamp_ntz").alias("filed_at"))
    changed = {"status_reading": t.readings, "pos_terminal": t.terminals, "terminal_profile": t.profiles, "acq_transaction": t.transactions}
    changed |= {"contract_request": t.requests.union(request), "contract_filing": t.filings.union(filing)}
    found = {r.request_id: r for r in history.backdated_contracts(spark, write_folder(changed)).collect()}
    assert (found[-1].terminal_code, found[-1].missed_months, found[-1].billed_others) == ("no 1 ", 4, 0)
