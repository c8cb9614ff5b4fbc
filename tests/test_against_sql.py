"""Each job with a SQL statement of its result must return the same bag of rows."""

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from downledger.plans import close
from downledger.plans.reference_sql import available, reference_sql

JOBS = {
    "asof_status_snapshot": close.asof_status_snapshot,
    "seeded_status_log": close.seeded_status_log,
    "status_change_points": close.status_change_points,
    "status_intervals": close.status_intervals,
    "outage_report": close.outage_report,
    "period_outages": close.period_outages,
    "period_transactions": close.period_transactions,
    "outage_transaction_counts": close.outage_transaction_counts,
    "silent_outages": close.silent_outages,
    "contract_periods": close.contract_periods,
    "contract_attribution": close.contract_attribution,
    "monthly_fact": close.monthly_fact,
    "monthly_downtime_hours": close.monthly_downtime_hours,
    "monthly_penalty": close.monthly_penalty,
}

RAW = ["status_reading", "pos_terminal", "terminal_profile", "acq_transaction", "contract_request"]


def canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return "None"
    if isinstance(v, (list, np.ndarray)):
        return repr(sorted(canon(x) for x in v))
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, float, decimal.Decimal, np.integer, np.floating)):
        f = float(v)
        return "None" if math.isnan(f) else format(round(f, 6), ".6f")
    return str(v)


def bag(df: pd.DataFrame, columns) -> pd.Series:
    rows = pd.DataFrame({c: [canon(v) for v in df[c].astype(object)] for c in columns})
    return rows.value_counts().sort_index()


def test_every_statement_has_a_job():
    statements = set(available()) - {"outage_chain", "silent_and_periods", "legacy_slices"}
    assert statements <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data}/{t}.parquet'")
    got = JOBS[name](spark, data).toPandas()
    want = con.execute(reference_sql(name)).df()
    assert list(got.columns) == [c for c in got.columns if c in want.columns]
    assert len(got) == len(want)
    assert bag(got, got.columns).equals(bag(want, got.columns))
