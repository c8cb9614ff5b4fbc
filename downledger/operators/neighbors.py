"""Previous and next row within a key, without putting a whole key in one task.

A plain ``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key
to one task and sorts it there.  One chatty terminal can hold a large share of
the log, so here each key is cut into buckets (for example by time) and the
window runs over ``(key, bucket)``.  The only row a bucket is missing is the
neighbour across its edge, which is the last (or first) row of the nearest
non-empty bucket on that side.  That row comes from a per-bucket summary: the
edge row of every non-empty bucket, then a ``lag``/``lead`` over buckets per key.
The summary holds at most one row per bucket, so its size per key is bounded by
the span of the key
divided by the bucket width, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__nb_bucket"
_ROW = "__nb_row"
_EDGE = "__nb_edge"
_IS_EDGE = "__nb_is_edge"


def with_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column | str,
    order: Sequence[str],
    carry: Sequence[str],
    direction: str = "prev",
    prefix: str = "prev_",
    keys_never_null: bool = False,
) -> DataFrame:
    """Add the previous (or next) row's ``carry`` columns within each key.

    keys:      partition columns.
    bucket:    a column expression, or the name of an existing column, that is
               non-decreasing in the sort order within a key (a time bucket, for
               example); it splits a key into independent window partitions.
               Passing the name of a column that an earlier call already
               partitioned by lets Spark reuse that partitioning.
    order:     ascending sort columns (NULLs first).  Rows tied on all of them
               must carry equal values.
    carry:     columns to copy from the neighbour, as ``{prefix}{name}``.
    direction: ``"prev"`` or ``"next"``.
    keys_never_null: the caller guarantees that keys and bucket are never NULL
               (for example because the table promises it); this saves the
               separate pass over rows with a NULL key.

    Adds ``{prefix}exists`` (whether a neighbour exists) and the carried columns.

    One window over ``(keys, bucket)`` yields both the in-bucket neighbour and a
    flag on each bucket's edge row (its last row for ``prev``, its first for
    ``next``).  The edge rows - at most one per non-empty bucket - are shifted
    by one bucket with a window per key and joined back on ``(keys, bucket)``,
    which matches the partitioning of the main window, so the large side is not
    shuffled again.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    keys = list(keys)
    if isinstance(bucket, str):
        base, bcol, drop = df, bucket, []
    else:
        base, bcol, drop = df.withColumn(_BUCKET, bucket), _BUCKET, [_BUCKET]
    row = F.struct(*[F.col(c).alias(c) for c in carry])
    shift, other = (F.lag, F.lead) if direction == "prev" else (F.lead, F.lag)
    sort = [F.col(c).asc_nulls_first() for c in order]

    # Rows whose key or bucket is NULL form their own (rare) groups and are
    # handled by a plain window; the rest carry explicit NOT NULL filters, which
    # keeps the two branches below identical so Spark reuses their shuffle.
    known = F.lit(True)
    for c in [*keys, bcol]:
        known = known & F.col(c).isNotNull()
    odd = None if keys_never_null else base.where(~known)
    base = base.where(known)

    w = Window.partitionBy(*keys, bcol).orderBy(*sort)
    inner = base.withColumn(_ROW, shift(row).over(w)).withColumn(_IS_EDGE, other(F.lit(1)).over(w).isNull())

    # The edge branch keeps every column of ``inner`` so that both branches share
    # one plan below the window and Spark reuses the shuffle instead of
    # recomputing the input.
    edge_rows = inner.where(F.col(_IS_EDGE)).select(*keys, bcol, F.struct(*[F.col(c) for c in inner.columns]).alias(_EDGE))
    ws = Window.partitionBy(*keys).orderBy(F.col(bcol))
    edges = edge_rows.select(*keys, bcol, shift(F.col(_EDGE)).over(ws).alias(_EDGE))

    joined = inner.join(edges, on=[*keys, bcol], how="left")
    edge = F.when(F.col(_EDGE).isNotNull(), F.struct(*[F.col(_EDGE)[c].alias(c) for c in carry]))
    neighbor = F.coalesce(F.col(_ROW), edge)
    out = joined.withColumn(f"{prefix}exists", neighbor.isNotNull())
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", neighbor[c])
    out = out.drop(_ROW, _EDGE, _IS_EDGE, *drop)
    if odd is None:
        return out

    wo = Window.partitionBy(*keys).orderBy(F.col(bcol).asc_nulls_first(), *sort)
    rest = odd.withColumn(_ROW, shift(row).over(wo)).withColumn(f"{prefix}exists", F.col(_ROW).isNotNull())
    for c in carry:
        rest = rest.withColumn(f"{prefix}{c}", F.col(_ROW)[c])
    rest = rest.drop(_ROW, *drop)
    return out.unionByName(rest)


def running_sums(df: DataFrame, keys: Sequence[str], bucket: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` by their running sums within each key, in the order of ``order``.

    As with ``with_neighbor``, a key is split by ``bucket``: sums run within each bucket, on top of
    the totals of the key's earlier buckets.  ``df`` is read twice, keys are never
    NULL and ``order`` is unique within a key.
    """
    groups = [*keys, bucket]
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*groups).agg(*[F.sum(c).alias(c) for c in columns])
    before = totals.select(*groups, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__before_{c}") for c in columns])
    within = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = {c: F.col(f"__before_{c}") + F.sum(c).over(within) for c in columns}
    return df.join(before, groups).withColumns(summed).select(df.columns)


def adaptive_time_bucket(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    rows_per_bucket: int,
    out: str = "time_bucket",
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Add a time bucket whose width is sized per key for about ``rows_per_bucket`` rows.

    Per-key row counts and time ranges come from one grouped aggregation (map-side
    partial aggregation, one row per key).  A key with at most ``rows_per_bucket``
    rows gets a single bucket (a plain per-key window); a key with more gets
    buckets of ``span * rows_per_bucket / rows`` seconds, rounded up to a
    power-of-two multiple of a minute.  Only those large keys carry a width, and
    there are at most ``total rows / rows_per_bucket`` of them, so the widths stay
    small enough to broadcast however many keys there are; if they are not (the
    check is a bounded count), they are joined and adaptive execution splits a
    skewed join.  ``sizing`` (keys and ``ts``) may give a cheaper set of rows to
    size from; keys missing from it get a single bucket.
    """
    from downledger.functions.calendar import epoch_seconds, seconds_between
    from downledger.operators.dims import bounded_broadcast

    keys = list(keys)
    stats = (df if sizing is None else sizing).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.min(ts).alias("__lo"), F.max(ts).alias("__hi")
    )
    span = (seconds_between(F.col("__lo"), F.col("__hi")) + 1).cast("double")
    raw = F.greatest(F.lit(60.0), span * F.lit(float(rows_per_bucket)) / F.col("__n"))
    width = (F.lit(60) * F.pow(F.lit(2.0), F.ceil(F.log2(raw / F.lit(60.0))))).cast("long")
    widths = stats.where(F.col("__n") > rows_per_bucket).select(*keys, width.alias("__w"))
    joined = df.join(bounded_broadcast(widths), on=keys, how="left")
    bucket = F.coalesce(F.floor(epoch_seconds(F.col(ts)) / F.col("__w")).cast("long"), F.lit(0).cast("long"))
    return joined.withColumn(out, bucket).drop("__w")


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket number of a ``timestamp_ntz`` for buckets of ``seconds`` width."""
    from downledger.functions.calendar import epoch_seconds

    return F.floor(epoch_seconds(ts) / F.lit(seconds)).cast("long")
