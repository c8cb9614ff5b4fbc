"""Laws that hold between jobs on the real tables, and brute-force checks of jobs without SQL."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from downledger.params import RunParams
from downledger.plans import close, reports, streams
from downledger.sources.tables import Tables

AS_OF = dt.datetime(2022, 12, 22)


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_backfill_month_equals_monthly_close(spark, sf):
    t = Tables(spark, sf)
    single = rows(close.penalty_df(t), "terminal_code", "month_label", "marketer_id", "hours", "penalty")
    multi = reports.backfill_df(t, first="1401/4", last="1401/4")
    assert rows(multi, "terminal_code", "month_label", "marketer_id", "hours", "penalty") == single


def test_silent_outages_are_zero_counts(spark, sf):
    t = Tables(spark, sf)
    counted = close.counted_outages_df(t).where((F.col("tx_count") == 0) & F.col("terminal_code").isNotNull())
    assert rows(counted.drop("tx_count"), "terminal_id", "start_ts") == rows(close.silent_outages_df(t), "terminal_id", "start_ts")


def test_intervals_leave_no_gaps(spark, sf):
    iv = close.status_intervals(spark, sf).toPandas().sort_values(["terminal_id", "start_ts", "end_ts"])
    for _, g in iv.groupby("terminal_id"):
        assert (g["end_ts"].iloc[:-1].values == g["start_ts"].iloc[1:].values).all()
        assert g["end_ts"].iloc[-1] == pd.Timestamp(AS_OF)
        assert (g["hours"].astype(float) >= 0).all()


def test_complete_attribution_one_row_per_overlapping_pair(spark, sf):
    t = Tables(spark, sf)
    seg = close.segments_df(t, complete=True).toPandas()
    silent = close.silent_outages_df(t).toPandas()
    periods = close.contract_periods_df(t).toPandas()
    pairs = silent.merge(periods, on="terminal_code", suffixes=("", "_c"))
    pairs = pairs[(pairs.start_ts < pairs.end_ts_c) & (pairs.end_ts > pairs.start_ts_c)]
    key = ["terminal_code", "start_ts", "end_ts", "start_ts_c", "end_ts_c", "marketer_id"]
    want = pairs[key].value_counts()
    got = seg.rename(columns={"outage_start": "start_ts", "outage_end": "end_ts", "contract_start": "start_ts_c",
                              "contract_end": "end_ts_c"})[key].value_counts()
    assert (got == 1).all()
    assert set(got.index) == set(want.index)


def test_exact_split_conserves_contract_time(spark, sf):
    got = close.split_by_month_exact(spark, sf).groupBy("request_id").agg(F.sum("hours").alias("h")).toPandas()
    periods = close.contract_periods_df(Tables(spark, sf)).toPandas()
    periods = periods[periods.end_ts > periods.start_ts]
    want = ((periods.end_ts - periods.start_ts).dt.total_seconds() / 3600).groupby(periods.request_id).sum()
    merged = got.set_index("request_id")["h"].reindex(want.index)
    assert np.allclose(merged.values, want.values)


def test_timeline_pieces_partition_the_periods(spark, sf):
    pieces = reports.effective_marketer_timeline(spark, sf).toPandas()
    periods = close.contract_periods_df(Tables(spark, sf)).toPandas()
    periods = periods[periods.end_ts > periods.start_ts]
    for code, g in periods.groupby("terminal_code"):
        p = pieces[pieces.terminal_code == code].sort_values("from_ts")
        assert (p.from_ts.iloc[1:].values >= p.to_ts.iloc[:-1].values).all()
        edges = sorted(set(g.start_ts) | set(g.end_ts))
        for a, b in zip(edges, edges[1:]):
            cover = g[(g.start_ts <= a) & (g.end_ts > a)]
            hit = p[(p.from_ts <= a) & (p.to_ts >= b)]
            if len(cover):
                assert len(hit) == 1 and hit.request_id.iloc[0] == cover.request_id.max()
            else:
                assert len(hit) == 0


def test_top_terminals_match_plain_ranking(spark, sf):
    from downledger.operators.months import split_exact

    o = close.outages_df(Tables(spark, sf))
    per = split_exact(o, "start_ts", "end_ts").groupBy("month_label", "terminal_id").agg(F.sum("seconds").alias("s")).toPandas()
    per = per.sort_values(["month_label", "s", "terminal_id"], ascending=[True, False, True])
    per["rank"] = per.groupby("month_label").cumcount() + 1
    want = sorted((m, int(k), int(t)) for m, k, t in per[per["rank"] <= 10][["month_label", "rank", "terminal_id"]].values)
    got = rows(reports.top_downtime_terminals(spark, sf), "month_label", "rank", "terminal_id")
    assert got == want


def test_incidents_cover_their_outages(spark, sf):
    inc = reports.incident_merge(spark, sf).toPandas()
    assert (inc.down_hours <= inc.span_hours + 1e-9).all()
    assert inc.outages.sum() == close.outages_df(Tables(spark, sf)).count()


def test_month_start_snapshot_brute_force(spark, sf):
    got = reports.terminal_status_at_month_start(spark, sf).toPandas()
    r = Tables(spark, sf).readings.toPandas()
    instant = pd.Timestamp(2022, 6, 22)  # Persian 1401/04/01
    before = r[r.reading_ts < instant].copy()
    before["fs"] = before.final_status.fillna(-1)
    best = before.sort_values(["reading_ts", "logged_at", "fs"]).groupby("terminal_id").tail(1)
    g = got[got.month_label == "1401/4"].set_index("terminal_id")
    assert set(g.index) == set(best.terminal_id)
    for row in best.itertuples():
        assert g.loc[row.terminal_id, "reading_ts"] == row.reading_ts
        assert g.loc[row.terminal_id, "final_status"] == (None if pd.isna(row.final_status) else row.final_status) or (
            pd.isna(g.loc[row.terminal_id, "final_status"]) and pd.isna(row.final_status)
        )


def test_stream_detector_equals_batch_over_accepted_readings(spark, sf):
    t = Tables(spark, sf)
    accepted = t.readings.where(F.col("logged_at") <= F.col("reading_ts") + F.expr("INTERVAL 24 HOURS"))
    from downledger.operators.outages import outage_report

    want = rows(outage_report(accepted, t.terminals, t.profiles), "terminal_id", "start_ts", "end_ts", "hours")
    first = rows(streams.stream_outage_detection(spark, sf), "terminal_id", "start_ts", "end_ts", "hours")
    again = rows(streams.stream_outage_detection(spark, sf), "terminal_id", "start_ts", "end_ts", "hours")
    assert first == want and again == want


def test_stream_ingest_and_staging_are_exactly_once(spark, sf):
    t = Tables(spark, sf)
    keyed = t.readings.where(F.col("terminal_id").isNotNull() & F.col("reading_ts").isNotNull()).count()
    assert streams.stream_status_ingest(spark, sf).count() == keyed
    assert streams.stream_status_ingest(spark, sf).count() == keyed
    staged = t.transactions.where(F.col("tx_ts") >= F.lit("2021-03-21 00:00:00").cast("timestamp_ntz")).count()
    assert streams.stream_transaction_staging(spark, sf).count() == staged
    assert streams.stream_transaction_staging(spark, sf).count() == staged


def test_stream_views_match_batch(spark, sf):
    r = Tables(spark, sf).readings.toPandas()
    latest = streams.stream_latest_status(spark, sf).toPandas().set_index("terminal_id")
    assert set(latest.index) == set(r.terminal_id)
    assert (latest.reading_ts == r.groupby("terminal_id").reading_ts.max().reindex(latest.index)).all()
    dedup = streams.stream_reading_dedup(spark, sf).toPandas()
    assert dedup.copies.sum() == len(r)
    assert len(dedup) == len(r.assign(fs=r.final_status.fillna(-1)).drop_duplicates(["terminal_id", "reading_ts", "fs"]))
    hourly = streams.stream_hourly_transactions(spark, sf).toPandas()
    tx = Tables(spark, sf).transactions.toPandas()
    usable = tx.terminal.notna() & (tx.terminal.str.len() >= 5)
    assert hourly.tx_count.sum() == usable.sum()


def test_rerunning_the_close_changes_nothing(spark, sf):
    first = rows(close.monthly_penalty(spark, sf), "terminal_code", "marketer_id", "hours", "penalty")
    fact1 = spark.table(close.FACT_TABLE).count()
    second = rows(close.monthly_penalty(spark, sf), "terminal_code", "marketer_id", "hours", "penalty")
    assert first == second and spark.table(close.FACT_TABLE).count() == fact1
    assert spark.table(close.FACT_TABLE).where(F.col("month_key") == 140105).count() == 0


def test_purge_removes_only_purge_months(spark, sf):
    fact = close.monthly_fact(spark, sf).toPandas()
    after = close.delete_fact_months(spark, sf).toPandas()
    assert (after.month_label != "1401/5").all()
    assert len(after) == (fact.month_label != "1401/5").sum()
    assert len(close.delete_fact_months(spark, sf).toPandas()) == len(after)


def test_ingest_conserves_rows(spark, sf):
    out = streams.ingest_status_log(spark, sf).count()
    bad = spark.table(streams.READING_QUARANTINE_TABLE).count()
    assert out + bad == Tables(spark, sf).readings.count()
    assert streams.ingest_status_log(spark, sf).count() == out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bucket_size_does_not_change_outages_or_intervals(spark, data_root, folder):
    """Sized time buckets split busy terminals into window partitions; the split must not show."""
    from downledger.operators import states as S

    t = Tables(spark, os.path.join(data_root, folder))
    tiny = RunParams(rows_per_bucket=50)
    cols = ("terminal_id", "start_ts", "end_ts", "end_status", "hours")
    assert rows(close.outages_df(t, tiny), *cols) == rows(close.outages_df(t), *cols)

    def intervals(p):
        return S.status_intervals(S.status_change_points(S.seeded_status_log(t.readings, p), p), p)

    icols = ("terminal_id", "start_ts", "end_ts", "status", "end_status")
    assert rows(intervals(tiny), *icols) == rows(intervals(RunParams()), *icols)
