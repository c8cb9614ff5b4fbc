import datetime as dt

from downledger.params import RunParams
from downledger.plans import close, reports
from downledger.sources.tables import Tables
from tests.helpers import profiles, readings, requests, terminals, transactions, write_folder

PARAMS = RunParams(as_of=dt.datetime(2022, 8, 1))


def _folder(spark, tx_day):
    d = dt.datetime
    return write_folder(
        {
            "status_reading": readings(
                spark,
                [(1, d(2021, 3, 1), 0), (1, d(2022, 6, 20), 95), (1, d(2022, 6, 21), 97), (1, d(2022, 6, 26), 0)],
            ),
            "pos_terminal": terminals(spark, [(1, "T50001", "10.0.0.1", 1)]),
            "terminal_profile": profiles(spark),
            "acq_transaction": transactions(spark, [(tx_day, "00050001", "PURCHASE", None)]),
            "contract_request": requests(
                spark,
                [(1, "50001", 1, "1401/01/01 00:00:00", None), (2, "50001", 2, "1401/04/02 06:00:00", None)],
            ),
        }
    )


def test_golden_monthly_close(spark):
    t = Tables(spark, _folder(spark, dt.datetime(2022, 6, 21)))
    got = sorted(
        (r.terminal_code, r.month_label, r.marketer_id, r.hours, r.month_id, r.penalty)
        for r in close.penalty_df(t, PARAMS).collect()
    )
    assert got == [(50001, "1401/4", 1, 30.0, "140104", 42000.0), (50001, "1401/4", 2, 66.0, "140104", 294000.0)]


def test_transaction_at_outage_end_voids_it(spark):
    t = Tables(spark, _folder(spark, dt.datetime(2022, 6, 26)))
    assert close.penalty_df(t, PARAMS).count() == 0


def test_backfill_month_equals_single_close(spark):
    t = Tables(spark, _folder(spark, dt.datetime(2022, 6, 21)))
    single = sorted(tuple(r) for r in close.penalty_df(t, PARAMS).collect())
    multi = sorted(tuple(r) for r in reports.backfill_df(t, PARAMS, "1401/3", "1401/5").collect() if r.month_label == "1401/4")
    assert single == multi


def test_hours_do_not_depend_on_the_time_zone(spark):
    """Clocks in Tehran went forward at midnight of 22 March 2022, inside this outage."""
    d = dt.datetime
    folder = write_folder(
        {
            "status_reading": readings(spark, [(1, d(2021, 3, 1), 0), (1, d(2022, 3, 21), 95), (1, d(2022, 3, 23, 6), 0)]),
            "pos_terminal": terminals(spark, [(1, "T50001", "10.0.0.1", 1)]),
            "terminal_profile": profiles(spark),
        }
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tehran")
    try:
        (outage,) = close.outage_report(spark, folder, PARAMS).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (outage.start_ts, outage.end_ts, float(outage.hours)) == (d(2022, 3, 21), d(2022, 3, 23, 6), 54.0)
