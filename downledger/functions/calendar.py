"""Persian (Solar Hijri) calendar as native Spark column expressions.

Spark has no Persian calendar, so conversions use the 33-year arithmetic leap
cycle, which agrees with the astronomical calendar for every date from 1950
through 2100.  All arithmetic is integer arithmetic on day numbers:

    year_start(y)  = 365*(y-1) + (8*y + 21) div 33       days before year y
    month_start(m) = 30*(m-1) + least(m-1, 6)              days before month m
    n              = unix_date + 492268                    days since 0001/01/01
    y              = 1 + (33*n + 3) div 12053
    day_of_year    = n - year_start(y)                     0-based

Months 1 to 6 have 31 days, 7 to 11 have 30 and month 12 has 29, or 30 in a
leap year.  Every function takes and returns ``Column`` objects, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day number of 1970-01-01 counted from Persian 0001/01/01 (day 0).
EPOCH_OFFSET = 492268

_NTZ_EPOCH = "1970-01-01 00:00:00"


def idiv(a: Column, b: int) -> Column:
    """Integer division of a non-negative column by a positive constant."""
    return F.call_function("div", a, F.lit(b))


# Gregorian text forms accepted for times: date and time with dashes, date and
# time with slashes, and a date with slashes (midnight).
GREGORIAN_FORMS = (
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z", "%Y-%m-%d %H:%M:%S"),
    (r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z", "%Y/%m/%d %H:%M:%S"),
    (r"^([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "%Y/%m/%d"),
)


def parse_gregorian(text: Column) -> Column:
    """``timestamp_ntz`` of a Gregorian text in one of ``GREGORIAN_FORMS``.

    The text must match a form exactly (zero-padded, no surrounding spaces) and
    name a real date and time; anything else gives NULL.  No time zone is
    involved: the parts are assembled with ``try_make_timestamp_ntz``.
    """
    out = []
    for pattern, _ in GREGORIAN_FORMS:
        parts = [F.regexp_extract(text, pattern, i).cast("int") for i in range(1, 4)]
        if pattern.count("(") == 6:
            parts += [F.regexp_extract(text, pattern, i).cast("int") for i in range(4, 7)]
        else:
            parts += [F.lit(0), F.lit(0), F.lit(0)]
        out.append(F.when(text.rlike(pattern), F.try_make_timestamp_ntz(*parts)))
    return F.coalesce(*out)


def parse_gregorian_text(value: str) -> dt.datetime:
    """A parameter given as Gregorian text in one of ``GREGORIAN_FORMS``."""
    for _, fmt in GREGORIAN_FORMS:
        try:
            return dt.datetime.strptime(value, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a Gregorian time in a known form: {value!r}")


def lit_ts(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; ``F.lit(datetime)`` would give a zoned timestamp.

    Text is read in any of ``GREGORIAN_FORMS``; other text is refused.
    """
    if isinstance(value, str):
        value = parse_gregorian_text(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``."""
    return seconds_between(lit_ts(_NTZ_EPOCH), ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier).

    Both are wall-clock times.  ``timestamp_diff`` would read them in the session's
    time zone and be an hour off across a change of its clocks.
    """
    return _whole_minutes(end - start) * 60 + _part("SECOND", end - start).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, as ``seconds_between``."""
    return _whole_minutes(end - start) * 60_000_000 + (_part("SECOND", end - start) * 1_000_000).cast("long")


def _part(unit: str, length: Column) -> Column:
    return F.extract(F.lit(unit), length)


def _whole_minutes(length: Column) -> Column:
    return (_part("DAY", length).cast("long") * 24 + _part("HOUR", length)) * 60 + _part("MINUTE", length)


def from_epoch_seconds(secs: Column) -> Column:
    """Inverse of ``epoch_seconds``, as a ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", secs, lit_ts(_NTZ_EPOCH))


def year_start(y: Column) -> Column:
    return F.lit(365) * (y - 1) + idiv(F.lit(8) * y + 21, 33)


def month_start(m: Column) -> Column:
    return F.lit(30) * (m - 1) + F.least(m - 1, F.lit(6))


def is_leap(y: Column) -> Column:
    return (year_start(y + 1) - year_start(y)) == 366


def month_length(y: Column, m: Column) -> Column:
    """True days in Persian month ``m`` of year ``y``."""
    return (
        F.when(m <= 6, F.lit(31))
        .when(m <= 11, F.lit(30))
        .otherwise(F.when(is_leap(y), F.lit(30)).otherwise(F.lit(29)))
    )


def _day_number(ts: Column) -> Column:
    return F.unix_date(F.to_date(ts)) + EPOCH_OFFSET


def persian_year(ts: Column) -> Column:
    return F.lit(1) + idiv(F.lit(33) * _day_number(ts) + 3, 12053)


def persian_date_struct(ts: Column) -> Column:
    """Struct ``(y, m, d)`` of the Persian date of a timestamp or date.

    Repeated sub-expressions (year, day of year) are shared by Spark's
    subexpression elimination inside the generated code.
    """
    n = _day_number(ts)
    y = F.lit(1) + idiv(F.lit(33) * n + 3, 12053)
    doy = n - year_start(y)
    m = F.lit(1) + F.when(doy < 186, idiv(doy, 31)).otherwise(idiv(doy - 6, 30))
    d = doy - month_start(m) + 1
    return F.struct(y.cast("int").alias("y"), m.cast("int").alias("m"), d.cast("int").alias("d"))


def persian_text(ts: Column) -> Column:
    """``YYYY/MM/DD HH:MM:SS`` in the Persian calendar, zero-padded."""
    p = persian_date_struct(ts)
    return F.format_string(
        "%04d/%02d/%02d %02d:%02d:%02d", p["y"], p["m"], p["d"], F.hour(ts), F.minute(ts), F.second(ts)
    )


def persian_day_key(ts: Column) -> Column:
    """``YYYYMMDD`` Persian day key."""
    p = persian_date_struct(ts)
    return F.format_string("%04d%02d%02d", p["y"], p["m"], p["d"])


def month_label(y: Column, m: Column) -> Column:
    """``YYYY/M`` label with the month unpadded."""
    return F.concat(y.cast("string"), F.lit("/"), m.cast("string"))


def persian_month_label(ts: Column) -> Column:
    p = persian_date_struct(ts)
    return month_label(p["y"], p["m"])


def persian_month_key(ts: Column) -> Column:
    """``100 * year + month`` of the Persian month, for sorting and partitioning."""
    p = persian_date_struct(ts)
    return p["y"] * 100 + p["m"]


def label_month_key(label: Column) -> Column:
    """``100 * year + month`` from a ``YYYY/M`` label."""
    parts = F.split(label, "/")
    return (parts.getItem(0).cast("int") * 100 + parts.getItem(1).cast("int")).cast("int")


def persian_to_ts(y: Column, m: Column, d: Column, hh=None, mi=None, ss=None) -> Column:
    """Gregorian ``timestamp_ntz`` of a Persian date and time.

    The parts must already be valid: the arithmetic rolls impossible dates forward.
    """
    days = year_start(y) + month_start(m) + d - 1 - EPOCH_OFFSET
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    if hh is None:
        return midnight
    secs = hh * 3600 + mi * 60 + ss
    return F.timestamp_add("SECOND", secs, midnight)


def month_index_start(idx: Column) -> Column:
    """Midnight starting the Persian month with index ``12*y + (m-1)``."""
    y = idiv(idx, 12)
    m = idx - y * 12 + 1
    return persian_to_ts(y, m, F.lit(1))


def persian_month_index(ts: Column) -> Column:
    p = persian_date_struct(ts)
    return p["y"] * 12 + p["m"] - 1


_PERSIAN_TEXT = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_persian(text: Column) -> Column:
    """Struct ``(valid, ts)`` for a Persian ``YYYY/MM/DD HH:MM:SS`` text.

    Valid only when the text has exactly that shape in ASCII digits, zero-padded,
    and names a real date and time (month 1-12, a day that exists in that month
    of that year, hour < 24, minute and second < 60).  No trimming is done.
    ``valid`` is NULL for a NULL text; ``ts`` is NULL unless the text is valid.
    """
    shaped = text.rlike(_PERSIAN_TEXT)

    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).try_cast("int")

    y, m, d = part(1, 4), part(6, 2), part(9, 2)
    hh, mi, ss = part(12, 2), part(15, 2), part(18, 2)
    real = (
        (y >= 1)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= month_length(y, F.least(F.greatest(m, F.lit(1)), F.lit(12))))
        & (hh < 24)
        & (mi < 60)
        & (ss < 60)
    )
    valid = F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(shaped & real, F.lit(False)))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, persian_to_ts(y, m, d, hh, mi, ss)).alias("ts"),
    )
