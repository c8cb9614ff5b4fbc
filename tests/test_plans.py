"""Physical plans of the close, and its independence from input order and partitioning."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from downledger.plans import close
from downledger.sources.tables import Tables


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "build",
    [close.outages_df, close.segments_df, close.penalty_df],
    ids=["outage_report", "contract_attribution", "monthly_penalty"],
)
def test_close_plans_stay_in_the_jvm_and_partitioned(spark, sf, build):
    plan = physical_plan(build(Tables(spark, sf)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
    # Every window is partitioned (an empty partition list would gather all rows
    # into one task), and nothing is funnelled into a single partition.
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(spec.strip() for spec in windows)
    # The one allowed single-partition exchange is Spark's own runtime bloom
    # filter: a fixed-size bit set merged from per-task partial filters.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "bloom_filter_agg" in lines[i + 1], line


class ShuffledTables(Tables):
    """The same rows in another order and another partitioning."""

    def _shuffle(self, df, n):
        return df.repartition(n).orderBy(F.rand(11))

    @property
    def readings(self):
        return self._shuffle(super().readings, 13)

    @property
    def transactions(self):
        return self._shuffle(super().transactions, 5)

    @property
    def requests(self):
        return self._shuffle(super().requests, 3)


def test_close_ignores_input_order_and_partitioning(spark, sf):
    def rows(t):
        return sorted(tuple(r) for r in close.penalty_df(t).collect())

    assert rows(ShuffledTables(spark, sf)) == rows(Tables(spark, sf))


def test_table_handle_remembers_plans_by_hashable_key(spark, sf):
    t = Tables(spark, sf)
    built = []

    def build():
        built.append(1)
        return len(built)

    assert t.memo(("x", 1), build) == 1
    assert t.memo(("x", 1), build) == 1
    assert t.memo(("x", ["unhashable"]), build) == 2
    assert t.memo(("x", ["unhashable"]), build) == 3
