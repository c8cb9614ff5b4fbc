
from pyspark.sql import functions as F

from downledger.functions.calendar import parse_persian
from downledger.functions.hours import tiered_penalty
from downledger.operators.months import split_exact, split_legacy
from downledger.params import DEFAULT_TARIFF

SPLITS = [
    ("1401/04/10 08:00:00", "1401/04/11 09:30:36", {"1401/4": 25.51}, None),
    ("1399/08/09 11:45:31", "1399/09/09 11:45:31", {"1399/8": 516.25, "1399/9": 203.75}, None),
    ("1401/05/31 12:00:00", "1401/08/02 06:00:00", {"1401/5": 12, "1401/6": 744, "1401/7": 720, "1401/8": 30}, None),
    ("1400/12/29 12:00:00", "1401/01/01 06:00:00", {"1400/12": 36, "1401/1": 6}, {"1400/12": 12, "1401/1": 6}),
    ("1400/11/30 00:00:00", "1401/02/01 12:00:00", {"1400/11": 24, "1401/2": 12},
     {"1400/11": 24, "1400/12": 696, "1401/1": 744, "1401/2": 12}),
    ("1400/04/01 00:00:00", "1401/04/02 00:00:00", {"1400/4": 8784}, None),
    ("1401/04/31 00:00:00", "1401/05/01 00:00:00", {"1401/4": 24, "1401/5": 0}, {"1401/4": 24}),
]


def _intervals(spark):
    rows = [(i, s, e) for i, (s, e, _, _) in enumerate(SPLITS)]
    df = spark.createDataFrame(rows, "i int, s string, e string")
    return df.select("i", parse_persian(F.col("s"))["ts"].alias("a"), parse_persian(F.col("e"))["ts"].alias("b"))


def _by_interval(rows):
    out = {}
    for r in rows:
        out.setdefault(r.i, {})[r.month_label] = out.get(r.i, {}).get(r.month_label, 0) + r.seconds / 3600
    return out


def test_legacy_split_golden(spark):
    got = _by_interval(split_legacy(_intervals(spark), "a", "b").collect())
    for i, (_, _, want, _) in enumerate(SPLITS):
        assert {k: round(v, 6) for k, v in got[i].items()} == {k: round(v, 6) for k, v in want.items()}, i


def test_exact_split_conserves_time(spark):
    iv = _intervals(spark)
    got = _by_interval(split_exact(iv, "a", "b").collect())
    for r in iv.collect():
        assert abs(sum(got[r.i].values()) - (r.b - r.a).total_seconds() / 3600) < 1e-9
    for i, (_, _, _, exact) in enumerate(SPLITS):
        if exact is not None:
            assert {k: round(v, 6) for k, v in got[i].items()} == exact, i


TARIFF = {24: None, 25: 7000, 45: 147000, 46: 114000, 81: 429000, 82: 369000, 136: 1017000, 137: 924000, 744: 11243000, 745: None}


def test_tariff_edges(spark):
    df = spark.createDataFrame([(h * 3600,) for h in TARIFF], "s long")
    got = {r.s // 3600: r.p for r in df.select("s", tiered_penalty(F.col("s"), DEFAULT_TARIFF).alias("p")).collect()}
    for h, want in TARIFF.items():
        if h == 24:
            continue
        assert got[h] == want, h
