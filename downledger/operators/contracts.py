"""Contract requests to validity periods, and outages to contract segments.

A contract request hands a terminal code to a marketer from a Persian start
text.  Its period ends at its explicit end, else at the start of the code's next
chargeable request in filing (``request_id``) order, else one second after the
run time, so that an outage still open at the run time ends inside the contract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downledger.functions.calendar import lit_ts, parse_persian, persian_day_key, seconds_between
from downledger.functions.hours import hours_decimal
from downledger.operators.neighbors import time_bucket
from downledger.params import RunParams

# Width of the time buckets that split the outage-to-contract range join.
PAIR_BUCKET_SECONDS = 30 * 86400


def parse_contract_dates(requests: DataFrame) -> DataFrame:
    """request_id, start_ts, start_valid, end_ts, end_valid for every request."""
    s = parse_persian(F.col("start_persian"))
    e = parse_persian(F.col("end_persian"))
    return requests.select(
        "request_id",
        s["ts"].alias("start_ts"),
        F.coalesce(s["valid"], F.lit(False)).alias("start_valid"),
        e["ts"].alias("end_ts"),
        e["valid"].alias("end_valid"),
    )


def _chargeable(requests: DataFrame, params: RunParams) -> DataFrame:
    return requests.filter(
        F.col("marketer_id").isNotNull() & (F.col("marketer_id") != params.excluded_marketer)
    )


def _with_dates(requests: DataFrame) -> DataFrame:
    s = parse_persian(F.col("start_persian"))
    e = parse_persian(F.col("end_persian"))
    return requests.select(
        "*",
        s["ts"].alias("__start"),
        F.coalesce(s["valid"], F.lit(False)).alias("__start_ok"),
        e["ts"].alias("__end"),
        F.coalesce(e["valid"], F.lit(True)).alias("__end_ok"),
    )


def contract_quarantine(requests: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """Chargeable requests whose start or (non-NULL) end text is not a real date."""
    dated = _with_dates(_chargeable(requests, params))
    reason = F.when(~F.col("__start_ok"), F.lit("invalid start_persian")).otherwise(F.lit("invalid end_persian"))
    return dated.filter(~F.col("__start_ok") | ~F.col("__end_ok")).select(
        *requests.columns, reason.alias("reason")
    )


def contract_periods(
    requests: DataFrame, params: RunParams = RunParams(), extra_keys=(), as_of: Column | None = None
) -> DataFrame:
    """Validity period of every chargeable request with valid date texts.

    Inverted and overlapping periods are kept unchanged.  The next request is
    found with ``lead`` over the code's requests; requests per code are few (a
    handful of handovers), so the window partition per code stays small.

    ``extra_keys`` name columns that keep independent sets of requests apart (for
    example those known at different closes); ``as_of`` then gives each its own
    run time instead of that of ``params``.
    """
    dated = _with_dates(_chargeable(requests, params)).filter(F.col("__start_ok") & F.col("__end_ok"))
    w = Window.partitionBy(*extra_keys, "terminal_code").orderBy("request_id")
    open_end = F.timestamp_add("SECOND", F.lit(1), lit_ts(params.as_of) if as_of is None else as_of)
    return dated.select(
        *extra_keys,
        "request_id",
        "terminal_code",
        "marketer_id",
        F.col("__start").alias("start_ts"),
        F.coalesce(F.col("__end"), F.lead("__start").over(w), open_end).alias("end_ts"),
    )


SEGMENT_COLUMNS = [
    "terminal_code",
    "day_key",
    "outage_start",
    "outage_end",
    "end_status",
    "marketer_id",
    "tag",
    "contract_start",
    "contract_end",
    "seg_start",
    "seg_end",
    "hours",
]


def attribute_outages(outages: DataFrame, periods: DataFrame, complete: bool = False, extra_keys=(), shared_keys=()) -> DataFrame:
    """Charged segments of silent outages against the contract periods of their code.

    With outage ``s..e`` and period ``cs..ce``:

    * ``IN``  when ``s >= cs`` and ``e <= ce``: charges ``s..e``;
    * ``cur`` when ``s < cs < e <= ce``: charges ``cs..e``;
    * ``pre`` when ``cs <= s < ce <= e``: charges ``s..ce``.

    The legacy rules charge nothing when the outage spans the whole period
    (``s < cs`` and ``e > ce``) and charge both ``IN`` and ``pre`` when the outage
    ends with the period.  ``complete=True`` adds a ``span`` segment ``cs..ce`` for
    the first case and keeps only ``IN`` for the second.  A period that ends before
    it starts, inside an outage, then shows as a ``span`` of negative length, which
    points to the faulty contract; bills leave it out.

    One range join feeds all tags: both sides are expanded into the 30-day
    buckets they cover and joined on ``(code, bucket)`` with the overlap test
    ``s <= ce and e >= cs``.  Many terminals can share a code, so a join on the
    code alone would pair every outage of the code with every contract of it;
    per bucket only the contracts in force around that time meet.  A pair is kept
    only in the bucket holding the start of its overlap, which both sides cover,
    so every overlapping pair is found exactly once.  The tags come from one
    array expression, exploded.  ``extra_keys`` are outage columns carried
    through (for example a billing run key); those also in ``shared_keys`` are
    columns of both sides and must agree.
    """
    o = outages.select(
        *extra_keys,
        "terminal_code",
        F.col("start_ts").alias("outage_start"),
        F.col("end_ts").alias("outage_end"),
        "end_status",
    )
    p = periods.select(
        *shared_keys,
        "terminal_code",
        "marketer_id",
        F.col("start_ts").alias("contract_start"),
        F.col("end_ts").alias("contract_end"),
    )
    s, e = F.col("outage_start"), F.col("outage_end")
    cs, ce = F.col("contract_start"), F.col("contract_end")

    def covered(a, b):
        # Buckets from the earlier to the later end point (an inverted contract
        # period still covers the instants between its two ends).
        lo, hi = F.least(a, b), F.greatest(a, b)
        return F.explode(F.sequence(time_bucket(lo, PAIR_BUCKET_SECONDS), time_bucket(hi, PAIR_BUCKET_SECONDS)))

    ob = o.select("*", covered(s, e).alias("__b"))
    pb = p.select("*", covered(cs, ce).alias("__b"))
    first_shared = time_bucket(F.greatest(s, cs), PAIR_BUCKET_SECONDS)
    pairs = (
        ob.join(pb, on=[*shared_keys, "terminal_code", "__b"], how="inner")
        .where((s <= ce) & (e >= cs) & (F.col("__b") == first_shared))
        .drop("__b")
    )

    is_in = (s >= cs) & (e <= ce)
    is_cur = (s < cs) & (e > cs) & (e <= ce)
    is_pre = (s >= cs) & (s < ce) & (e >= ce)
    tags = [
        F.when(is_in, F.struct(F.lit("IN").alias("tag"), s.alias("seg_start"), e.alias("seg_end"))),
        F.when(is_cur, F.struct(F.lit("cur").alias("tag"), cs.alias("seg_start"), e.alias("seg_end"))),
    ]
    if complete:
        tags.append(F.when(is_pre & ~is_in, F.struct(F.lit("pre").alias("tag"), s.alias("seg_start"), ce.alias("seg_end"))))
        is_span = (s < cs) & (e > ce)
        tags.append(F.when(is_span, F.struct(F.lit("span").alias("tag"), cs.alias("seg_start"), ce.alias("seg_end"))))
    else:
        tags.append(F.when(is_pre, F.struct(F.lit("pre").alias("tag"), s.alias("seg_start"), ce.alias("seg_end"))))
    segs = pairs.select("*", F.explode(F.array(*tags)).alias("__seg")).where(F.col("__seg").isNotNull())
    return (
        segs.select(
            *extra_keys,
            "terminal_code",
            persian_day_key(e).alias("day_key"),
            "outage_start",
            "outage_end",
            F.col("end_status").cast("int").alias("end_status"),
            "marketer_id",
            F.col("__seg.tag").alias("tag"),
            "contract_start",
            "contract_end",
            F.col("__seg.seg_start").alias("seg_start"),
            F.col("__seg.seg_end").alias("seg_end"),
            hours_decimal(seconds_between(F.col("__seg.seg_start"), F.col("__seg.seg_end"))).alias("hours"),
        )
        .distinct()
    )
