"""Corrected bills, charge audits and billing summaries against plain Python over the steps they build on."""

import datetime as dt
from collections import defaultdict

import pytest

from downledger.operators.contracts import attribute_outages
from downledger.params import DEFAULT_TARIFF, ts
from downledger.plans import close, reports

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def silent(spark, folder):
    return close.silent_outages(spark, folder).collect()


@pytest.fixture(scope="module")
def periods(spark, folder):
    found = defaultdict(set)
    for p in close.contract_periods(spark, folder).collect():
        found[p.terminal_code].add((p.marketer_id, p.start_ts, p.end_ts))
    return found


@pytest.fixture(scope="module")
def backfill(spark, folder):
    return reports.penalty_backfill(spark, folder).collect()


def price(hours):
    return next((base + (hours - low) * rate for low, high, base, rate in DEFAULT_TARIFF if low < hours <= high), None)


def by_key(rows, *names):
    keyed = {tuple(row[n] for n in names): row for row in rows}
    assert len(keyed) == len(rows)
    return keyed


def test_reconciliation_puts_both_bills_side_by_side(spark, folder):
    old = by_key(close.monthly_penalty(spark, folder).collect(), "terminal_code", "marketer_id")
    new = by_key(close.monthly_penalty_exact(spark, folder).collect(), "terminal_code", "marketer_id")
    rows = by_key(reports.penalty_reconciliation(spark, folder).collect(), "terminal_code", "marketer_id")
    assert rows.keys() == old.keys() | new.keys()
    for key, row in rows.items():
        a, b = (side[key].penalty if key in side else 0.0 for side in (old, new))
        assert row.penalty_delta == (None if a is None or b is None else pytest.approx(b - a))
        assert (row.legacy_hours, row.exact_hours) == tuple(side[key].hours if key in side else None for side in (old, new))


def test_marketer_summary_adds_up_the_bills(spark, folder, backfill):
    bills = defaultdict(list)
    for b in backfill:
        bills[b.marketer_id, b.month_label].append(b)
    rows = by_key(reports.marketer_monthly_summary(spark, folder).collect(), "marketer_id", "month_label")
    assert rows.keys() == bills.keys()
    for key, row in rows.items():
        own = bills[key]
        assert (row.terminals, row.unpriced) == (len({b.terminal_code for b in own}), sum(b.penalty is None for b in own))
        assert (row.hours, row.penalty) == (pytest.approx(sum(b.hours for b in own)), pytest.approx(sum(b.penalty or 0 for b in own)))


def test_a_contract_ending_before_it_starts_shows_as_a_negative_span(spark):
    day = dt.datetime(2022, 7, 1)
    outages = spark.createDataFrame([("00001", day, day + 240 * HOUR, 1)], "terminal_code string, start_ts timestamp_ntz, end_ts timestamp_ntz, end_status int")
    inverted = spark.createDataFrame([("00001", 5, day + 144 * HOUR, day + 24 * HOUR)], "terminal_code string, marketer_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz")
    assert [(s.tag, float(s.hours)) for s in attribute_outages(outages, inverted, complete=True).collect()] == [("span", -120.0)]
    assert attribute_outages(outages, inverted).count() == 0
