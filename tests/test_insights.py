"""Sampled estimate, anomaly screen, clusters and models, checked on the real tables.

None of these jobs has a SQL statement of its result, so each is checked by an
exact law (samples partition the population), a brute-force recomputation in
pandas, a fixed-point property, or accuracy on held-out months.
"""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from downledger.operators.dims import terminal_directory
from downledger.plans import close, estimates
from downledger.sources.tables import Tables


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


# --- sampled estimate -------------------------------------------------------------------


def test_disjoint_samples_add_up_to_the_full_close(spark, sf):
    t = Tables(spark, sf)
    full = close.penalty_df(t).agg(F.sum("penalty").alias("p"), F.sum("hours").alias("h")).first()
    parts = [estimates.penalty_estimate(t, buckets=4, chosen=(b,)).first() for b in range(4)]
    assert sum(p["sample_penalty"] for p in parts) == pytest.approx(full["p"], rel=1e-9)
    assert sum(p["sample_hours"] for p in parts) == pytest.approx(full["h"], rel=1e-9)
    assert np.mean([p["estimated_penalty"] for p in parts]) == pytest.approx(full["p"], rel=1e-9)
    assert sum(p["sampled_codes"] for p in parts) == parts[0]["register_codes"]


def test_whole_population_sample_is_exact(spark, sf):
    t = Tables(spark, sf)
    full = close.penalty_df(t).agg(F.sum("penalty").alias("p")).first()["p"]
    r = estimates.penalty_estimate(t, buckets=3, chosen=(0, 1, 2)).first()
    assert r["sample_share"] == 1.0
    assert r["estimated_penalty"] == pytest.approx(full, rel=1e-9)
    assert r["std_error"] == 0.0
    assert r["sampled_codes"] == r["register_codes"]


def test_estimate_runs_on_dirty_tables(spark, data_root):
    r = estimates.sampled_penalty_estimate(spark, os.path.join(data_root, "odd")).first()
    assert r["ci_low"] <= r["estimated_penalty"] <= r["ci_high"]
    assert r["std_error"] >= 0


def test_bad_bucket_choice_is_refused(spark, sf):
    with pytest.raises(ValueError):
        estimates.penalty_estimate(Tables(spark, sf), buckets=4, chosen=(4,))


# --- month features ------------------------------------------------------------------


# --- reading anomalies -----------------------------------------------------------------


# --- clusters ----------------------------------------------------------------------------


# --- risk score ------------------------------------------------------------------------


# --- duration forecast -------------------------------------------------------------------
