"""Stored results outlast later runs, and a stopped run leaves the table as it was."""

import datetime as dt
from decimal import Decimal

import pytest

from downledger.params import RunParams
from downledger.plans import close, loads, reports, streams
from downledger.sources import sinks, versions
from tests.helpers import profiles, readings, requests, terminals, transactions, write_folder

PARAMS = RunParams(as_of=dt.datetime(2022, 8, 1))
D = dt.datetime


def folder(spark, down_from, tx):
    """One terminal, down from ``down_from`` to 26 June 2022."""
    return write_folder(
        {
            "status_reading": readings(spark, [(1, D(2021, 3, 1), 0), (1, down_from, 95), (1, D(2022, 6, 26), 0)]),
            "pos_terminal": terminals(spark, [(1, "T50001", "10.0.0.1", 1)]),
            "terminal_profile": profiles(spark),
            "acq_transaction": transactions(spark, tx),
            "contract_request": requests(spark, [(1, "50001", 1, "1401/01/01 00:00:00", None)]),
        }
    )


@pytest.fixture(scope="module")
def two_folders(spark):
    day = dt.timedelta(days=1)
    first = [(D(2022, 6, 27), "00050001", "PURCHASE", Decimal("5.00"))]
    return folder(spark, D(2022, 6, 20), first), folder(spark, D(2022, 6, 23), [(first[0][0] + day, *first[0][1:])] * 2)


JOBS = {
    close.outage_report: (D(2022, 6, 20), D(2022, 6, 23), "start_ts"),
    close.period_outages: (D(2022, 6, 22), D(2022, 6, 23), "start_ts"),
    close.period_transactions: (D(2022, 6, 27), D(2022, 6, 28), "tx_ts"),
    close.outage_transaction_counts: (D(2022, 6, 22), D(2022, 6, 23), "start_ts"),
    close.stage_transactions: (D(2022, 6, 27), D(2022, 6, 28), "tx_ts"),
    close.contract_attribution: (D(2022, 6, 22), D(2022, 6, 23), "seg_start"),
    reports.penalty_backfill: (96 + 48.0, 72.0, "hours"),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_outlast_the_next_run(spark, two_folders, job):
    first, second = (job(spark, data, PARAMS) for data in two_folders)
    before, after, column = JOBS[job]
    got = [{row[column] for row in result.collect()} for result in (first, second)]
    if job is reports.penalty_backfill:
        assert len(got[0]) and len(got[1]) and got[0] != got[1]
    else:
        assert got == [{before}, {after}]


def test_staged_transactions_are_copied_whole(spark):
    late, early = D(2021, 3, 21), D(2021, 3, 20, 23, 59, 59)
    rows = [(late, " 0005", "purchase ", None), (late, " 0005", "purchase ", None), (late, None, "TOPUP", Decimal("1.50")), (early, "1", "TOPUP", Decimal("2.00"))]
    data = write_folder({"acq_transaction": transactions(spark, rows)})
    staged = close.stage_transactions(spark, data)
    assert sorted(map(repr, map(tuple, staged.collect()))) == sorted(map(repr, rows[:3]))
    assert spark.table(close.TX_STAGE_TABLE).count() == 3
    nothing = write_folder({"acq_transaction": transactions(spark, rows[3:])})
    assert close.stage_transactions(spark, nothing).count() == 0
    assert spark.table(close.TX_STAGE_TABLE).count() == 0 and spark.table(close.TX_STAGE_TABLE).columns == staged.columns


def test_a_stopped_run_leaves_the_old_version(spark):
    name, rows = "stopped_run", spark.range(3)
    sinks.replace_table(rows, name)
    location = sinks.table_location(spark, name)
    broken = rows.selectExpr("if(id < 2, id, raise_error('stopped')) as id")
    with pytest.raises(Exception, match="stopped"):
        sinks.replace_table(broken, name)
    assert spark.table(name).count() == 3
    assert versions.current(spark, location, rows.schema).count() == 3 and len(versions.versions(spark, location)) == 1
    sinks.replace_table(rows.selectExpr("cast(id as string) as other"), name)
    assert spark.table(name).columns == ["other"] and len(versions.versions(spark, location)) == 2


def test_control_totals(spark):
    h = D(2022, 1, 1)
    log = readings(spark, [(1, h, 0), (1, h, 0), (2, h, None), (3, h, 95, D(2021, 12, 31))])
    tx = transactions(spark, [(D(2021, 3, 20), "1", "TOPUP", None), (h, None, "TOPUP", None), (h, None, "TOPUP", None)])
    asked = requests(spark, [(1, "1", 5, "1400/01/01 00:00:00", None), (2, "1", 999, "no date", None), (3, "1", None, "1400/01/01 00:00:00", None), (4, "1", 5, "1400/13/01 00:00:00", None), (5, "2", 6, "1400/01/02 00:00:00", "never")])
    data = write_folder({"status_reading": log, "acq_transaction": tx, "contract_request": asked})
    assert [tuple(r) for r in loads.load_control_totals(spark, data).collect()] == [
        ("status_reading", 4, 3, 1, 0),
        ("acq_transaction", 3, 2, 0, 1),
        ("contract_request", 5, 1, 2, 2),
    ]
    assert spark.table(loads.CONTRACT_TABLE).count() == 1 and spark.table(close.CONTRACT_QUARANTINE_TABLE).count() == 2
    assert [r.reason for r in spark.table(streams.READING_QUARANTINE_TABLE).collect()] == ["reading_ts after logged_at"]
    empty = write_folder({"status_reading": log.where("false"), "acq_transaction": tx.where("false"), "contract_request": asked.where("false")})
    assert [tuple(r)[1:] for r in loads.load_control_totals(spark, empty).collect()] == [(0, 0, 0, 0)] * 3
