"""Monthly fact, monthly totals and the tiered penalty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downledger.functions.calendar import label_month_key
from downledger.functions.codes import numeric_code
from downledger.functions.hours import hours_double, tiered_penalty
from downledger.operators.months import split_exact, split_legacy
from downledger.params import RunParams

FACT_COLUMNS = [
    "terminal_code",
    "month_label",
    "marketer_id",
    "hours",
    "seg_start",
    "seg_end",
    "contract_start",
    "contract_end",
]

PENALTY_COLUMNS = ["terminal_code", "month_label", "marketer_id", "hours", "month_id", "penalty"]


def monthly_slices(segments: DataFrame, exact: bool = False, extra_keys=()) -> DataFrame:
    """Month slices of charged segments, with integer ``seconds`` and double ``hours``.

    ``exact=False`` follows the legacy month rule; ``exact=True`` the true calendar.
    The terminal code becomes a number (a non-numeric code fails the job).
    """
    base = segments.select(
        *extra_keys,
        numeric_code(F.col("terminal_code")).alias("terminal_code"),
        "marketer_id",
        "seg_start",
        "seg_end",
        "contract_start",
        "contract_end",
    )
    split = split_exact(base, "seg_start", "seg_end") if exact else split_legacy(base, "seg_start", "seg_end")
    return split.select(
        *extra_keys,
        "terminal_code",
        "month_label",
        "marketer_id",
        hours_double(F.col("seconds")).alias("hours"),
        "seg_start",
        "seg_end",
        "contract_start",
        "contract_end",
        "seconds",
    )


def monthly_totals(slices: DataFrame, extra_keys=()) -> DataFrame:
    """Seconds and hours per terminal code, month and marketer, with ``month_key``."""
    return (
        slices.groupBy(*extra_keys, "terminal_code", "month_label", "marketer_id")
        .agg(F.sum("seconds").alias("seconds"))
        .select(
            *extra_keys,
            "terminal_code",
            "month_label",
            label_month_key(F.col("month_label")).alias("month_key"),
            "marketer_id",
            hours_double(F.col("seconds")).alias("hours"),
            "seconds",
        )
    )


def price_totals(totals: DataFrame, params: RunParams = RunParams(), extra_keys=()) -> DataFrame:
    """Keep totals above the free allowance and price them on the tariff."""
    return totals.where(F.col("seconds") > params.free_hours * 3600).select(
        *extra_keys,
        "terminal_code",
        "month_label",
        "marketer_id",
        hours_double(F.col("seconds")).alias("hours"),
        F.replace(F.col("month_label"), F.lit("/"), F.lit("0")).alias("month_id"),
        tiered_penalty(F.col("seconds"), params.tariff).alias("penalty"),
    )


def monthly_penalty_from_slices(slices: DataFrame, month: str, params: RunParams = RunParams()) -> DataFrame:
    """Penalty rows of one billed month from its month slices."""
    billed = slices.where(F.col("month_label") == month)
    return price_totals(monthly_totals(billed), params)
