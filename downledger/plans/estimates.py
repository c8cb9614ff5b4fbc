"""Quick estimates of the close from a sample of terminal codes.

The full close reads the whole monitoring log.  Before it runs, an estimate of the
billed month's total penalty can come from a hash sample of terminal codes: the
same close, run only over the sampled codes' readings, transactions and
contracts, with each sampled code weighted by the inverse of the sampling share
(Horvitz-Thompson).  Because codes enter a sample independently of their
downtime, the estimate is unbiased, and averaging the estimates of all disjoint
samples of one salt gives back the full total exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downledger.functions.codes import terminal_code
from downledger.operators.sampling import SampledTables, in_sample
from downledger.params import RunParams
from downledger.plans.close import DEFAULT, penalty_df
from downledger.sources.tables import Tables

# Default sampling rule: one bucket in ten, salted so that samples can be redrawn.
SAMPLE_BUCKETS = 10
SAMPLE_CHOSEN = (0,)
SAMPLE_SALT = "penalty-sample-1"


def penalty_estimate(
    tables: Tables,
    params: RunParams = DEFAULT,
    buckets: int = SAMPLE_BUCKETS,
    chosen: Sequence[int] = SAMPLE_CHOSEN,
    salt: str = SAMPLE_SALT,
    z: float = 1.96,
) -> DataFrame:
    """One row: the billed month's total penalty and hours estimated from a code sample.

    ``std_error`` is the usual variance estimate of a Poisson sample,
    ``(1-p)/p^2 * sum(y^2)`` over the sampled codes' totals ``y``; the interval is
    ``estimate +- z * std_error``.  Rows priced NULL (above the tariff's last band)
    are counted in ``unpriced_rows`` and left out of the penalty sums.
    """
    chosen = sorted({int(b) for b in chosen})
    if not chosen or chosen[0] < 0 or chosen[-1] >= buckets:
        raise ValueError("chosen buckets must lie in 0..buckets-1")
    share = len(chosen) / buckets
    sample = SampledTables(tables, buckets, chosen, salt)
    per_code = penalty_df(sample, params).groupBy("terminal_code").agg(
        F.sum("penalty").alias("y"),
        F.sum("hours").alias("h"),
        F.count(F.when(F.col("penalty").isNull(), F.lit(1))).alias("unpriced"),
    )
    code = terminal_code(F.col("serial"))
    register = (
        tables.terminals.select(code.alias("c"))
        .where(F.col("c").isNotNull())
        .groupBy("c")
        .agg(F.lit(1).alias("one"))
        .select(
            F.lit(None).cast("double").alias("y"),
            F.lit(None).cast("double").alias("h"),
            F.lit(None).cast("bigint").alias("unpriced"),
            F.lit(1).alias("reg"),
            in_sample(F.col("c"), buckets, chosen, salt).cast("int").alias("reg_sampled"),
        )
    )
    billed = per_code.select("y", "h", "unpriced", F.lit(0).alias("reg"), F.lit(0).alias("reg_sampled"))
    # Both one-row summaries come from a single aggregation over the union.
    totals = billed.unionByName(register).agg(
        F.coalesce(F.sum("y"), F.lit(0.0)).alias("sample_penalty"),
        F.coalesce(F.sum(F.col("y") * F.col("y")), F.lit(0.0)).alias("y2"),
        F.coalesce(F.sum("h"), F.lit(0.0)).alias("sample_hours"),
        F.coalesce(F.sum("unpriced"), F.lit(0)).cast("bigint").alias("unpriced_rows"),
        F.count(F.when(F.col("reg") == 0, F.lit(1))).alias("billed_codes_in_sample"),
        F.sum("reg").cast("bigint").alias("register_codes"),
        F.sum("reg_sampled").cast("bigint").alias("sampled_codes"),
    )
    se = F.sqrt(F.lit((1.0 - share) / (share * share)) * F.col("y2"))
    est = F.col("sample_penalty") / F.lit(share)
    return totals.select(
        F.lit(params.billed_month).alias("billed_month"),
        F.lit(share).alias("sample_share"),
        "register_codes",
        "sampled_codes",
        "billed_codes_in_sample",
        "sample_penalty",
        est.alias("estimated_penalty"),
        se.alias("std_error"),
        F.greatest(est - F.lit(z) * se, F.lit(0.0)).alias("ci_low"),
        (est + F.lit(z) * se).alias("ci_high"),
        "sample_hours",
        (F.col("sample_hours") / F.lit(share)).alias("estimated_hours"),
        "unpriced_rows",
    )


def sampled_penalty_estimate(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """The billed month's total penalty estimated from one code in ten, with a 95% interval."""
    return penalty_estimate(Tables(spark, data_dir), params)
