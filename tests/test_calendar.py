import datetime as dt

import pytest

from pyspark.sql import functions as F

from downledger.functions import calendar as C

GOLDEN = [
    ("1399/12/30", dt.date(2021, 3, 20)),
    ("1400/01/01", dt.date(2021, 3, 21)),
    ("1400/12/29", dt.date(2022, 3, 20)),
    ("1401/04/01", dt.date(2022, 6, 22)),
    ("1401/07/01", dt.date(2022, 9, 23)),
    ("1403/01/01", dt.date(2024, 3, 20)),
    ("1403/12/30", dt.date(2025, 3, 20)),
]


def test_golden_dates_both_ways(spark):
    rows = [(p, dt.datetime.combine(g, dt.time())) for p, g in GOLDEN]
    df = spark.createDataFrame(rows, "p string, g timestamp_ntz")
    out = df.select(
        "p",
        "g",
        C.persian_text(F.col("g")).alias("text"),
        C.parse_persian(F.concat(F.col("p"), F.lit(" 00:00:00")))["ts"].alias("back"),
    ).collect()
    for r in out:
        assert r.text == r.p + " 00:00:00"
        assert r.back == r.g


def test_matches_icu_and_round_trips(spark):
    days = spark.range(-7300, 47500, 53).select(F.date_from_unix_date(F.col("id").cast("int")).cast("timestamp_ntz").alias("t"))
    df = days.select("t", C.persian_date_struct(F.col("t")).alias("p"), C.persian_text(F.col("t")).alias("txt"))
    back = df.select("t", "p", C.parse_persian(F.col("txt")).alias("b")).collect()
    jvm = spark._jvm
    cal = jvm.com.ibm.icu.util.PersianCalendar(jvm.com.ibm.icu.util.TimeZone.getTimeZone("UTC"))
    for r in back:
        assert r.b.valid and r.b.ts == r.t
        cal.setTimeInMillis(int((r.t - dt.datetime(1970, 1, 1)).total_seconds() * 1000))
        assert (cal.get(1), cal.get(2) + 1, cal.get(5)) == (r.p.y, r.p.m, r.p.d)


def test_parse_rejects_malformed_texts(spark):
    cases = {
        "1401/04/01 10:20:30": True,
        "1400/12/30 00:00:00": False,  # 1400 is a common year
        "1399/12/30 00:00:00": True,
        "1401/07/31 00:00:00": False,  # months 7-12 have 30 days at most
        "1401/4/01 00:00:00": False,  # unpadded
        "1401/04/01": False,  # date only
        "۱۴۰۱/۰۴/۰۱ 00:00:00": False,  # Persian digits
        "1401/04/01 24:00:00": False,
        "1401/13/01 00:00:00": False,
        "1401/04/01 10:20:30 ": False,  # no trimming
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.v for r in df.select("t", C.parse_persian(F.col("t"))["valid"].alias("v")).collect()}
    for k, v in cases.items():
        assert got[k] is v, k
    assert got[None] is None


def test_labels_and_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 7, 1, 5, 6, 7),)], "t timestamp_ntz")
    r = df.select(
        C.persian_month_label(F.col("t")).alias("label"),
        C.persian_month_key(F.col("t")).alias("key"),
        C.persian_day_key(F.col("t")).alias("day"),
        C.label_month_key(F.lit("1401/10")).alias("k10"),
    ).first()
    assert (r.label, r.key, r.day, r.k10) == ("1401/4", 140104, "14010410", 140110)


def test_gregorian_texts_in_three_forms(spark):
    from downledger.functions.calendar import parse_gregorian, parse_gregorian_text

    texts = [
        "2021-03-21 00:00:00",
        "2022/06/22 13:45:07",
        "2022/06/22",
        "2021-02-29 00:00:00",  # no such day
        "2022-6-22 00:00:00",  # not zero-padded
        " 2022/06/22",
        "2022/06/22 24:00:00",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["ts"] for r in df.select(parse_gregorian(F.col("t")).alias("ts")).collect()]
    assert got == [
        dt.datetime(2021, 3, 21),
        dt.datetime(2022, 6, 22, 13, 45, 7),
        dt.datetime(2022, 6, 22),
        None,
        None,
        None,
        None,
        None,
    ]
    assert parse_gregorian_text("2022/06/22") == dt.datetime(2022, 6, 22)
    with pytest.raises(ValueError):
        parse_gregorian_text("22/06/2022")


def test_persian_text_round_trips_to_the_second(spark):
    """Random instants (hypothesis) survive rendering to Persian text and parsing back."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    instants = st.lists(
        st.datetimes(min_value=dt.datetime(1950, 1, 1), max_value=dt.datetime(2100, 12, 31, 23, 59, 59)).map(
            lambda x: x.replace(microsecond=0)
        ),
        min_size=1,
        max_size=200,
    )

    @settings(max_examples=5, deadline=None)
    @given(instants)
    def check(values):
        df = spark.createDataFrame([(v.strftime("%Y-%m-%d %H:%M:%S"),) for v in values], "s string").select(
            F.col("s").cast("timestamp_ntz").alias("t")
        )
        got = df.select("t", C.parse_persian(C.persian_text(F.col("t"))).alias("b")).collect()
        for r in got:
            assert r.b.valid and r.b.ts == r.t

    check()
