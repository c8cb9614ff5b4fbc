"""Secrets in texts: fixed patterns plus character models of random strings.

Three patterns find assignments of credentials, access key ids and long
hexadecimal strings.  Further secrets have no fixed form, but look random: each
long run of key characters is scored by two character Markov models, one
trained on random strings and one on ordinary identifiers, and counts as a
secret when its log-likelihood ratio per character is high enough.

Everything is built from SQL functions, so the scan stays inside the JVM.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: Runs that the character models judge, and the ratio per character from which a run counts as random.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
MIN_RATIO = 0.0
KINDS = ("assign", "access", "hex", "random")
#: Labelled strings of each class that the models are trained on, taken in hash order.
TRAINING_STRINGS = 20_000
_CODES = 128
_BLOCK = 64
#: Share of held-out ordinary strings that may count as random.
FALSE_ALARMS = 0.001
#: Texts without any of these cannot match the pattern; looking for them first is cheap.
_NEEDED = {ASSIGN: "=:", ACCESS: ["AKIA"]}


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """What ``group`` of each leftmost match of ``pattern`` holds."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    needed = [text.contains(part) for part in _NEEDED.get(pattern, ())]
    return F.when(reduce(Column.__or__, needed), found).otherwise(F.array().cast("array<string>")) if needed else found


def _pieces(text: Column, pattern: str) -> Column:
    """``text`` as pairs of the ``gap`` before each leftmost match of ``pattern`` and its ``value``; the last value is null."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), _matches(text, pattern).alias("value"))


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost matches of ``pattern``, which matches no empty text, as ``start, kind, end, value`` in code points.

    Positions come from adding up lengths, in blocks of ``_BLOCK`` matches: an
    array is copied when it grows, so one that held all matches of a long text
    would cost the square of their number.
    """
    found = F.filter(_pieces(text, pattern), lambda pair: pair["value"].isNotNull())
    empty = F.from_json(F.lit("[]"), "array<struct<start:int,kind:int,end:int,value:string>>")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def located(block: Column) -> Column:
        return F.aggregate(block["pairs"], F.struct(block["at"].alias("at"), empty.alias("spans")), step, lambda done: done["spans"])

    def size(pairs: Column) -> Column:
        return F.aggregate(pairs, F.lit(0), lambda n, pair: n + F.length(pair["gap"]) + F.length(pair["value"]))

    def place(done: Column, pairs: Column) -> Column:
        return F.struct((done["at"] + size(pairs)).alias("at"), F.concat(done["blocks"], F.array(done["at"])).alias("blocks"))

    def blocks(pairs: Column) -> Column:
        last = F.floor((F.size(pairs) - 1) / _BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(pairs, i * _BLOCK + 1, _BLOCK))

    def joined(parts: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("blocks"))
        starts = F.aggregate(parts, nothing, place, lambda done: done["blocks"])
        return F.flatten(F.transform(F.arrays_zip(parts.alias("pairs"), starts.alias("at")), located))

    return F.when(F.size(_matches(text, pattern)) > 0, _once(_once(found, blocks), joined)).otherwise(empty)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), F.ascii)


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, random against ordinary, from ``value, is_random``.

    At most ``TRAINING_STRINGS`` strings of each class are used.  Counts are
    smoothed towards equal odds of all key characters, which also defines a
    class without samples.  The result has one entry per pair of ASCII codes,
    the first code being 0 at the start of a string.
    """
    ranked = [
        samples.where(F.col("is_random") == flag).where("value is not null").distinct().orderBy(F.xxhash64("value"), "value").limit(TRAINING_STRINGS)
        for flag in (True, False)
    ]
    codes = _codes(F.col("value"))
    pairs = ranked[0].union(ranked[1]).select("is_random", F.explode(F.arrays_zip(F.concat(F.array(F.lit(0)), codes).alias("a"), codes.alias("b"))).alias("p"))
    counted = pairs.where("p.b between 1 and 127 and p.a < 128").groupBy("is_random", "p.a", "p.b").count().collect()
    counts = {(row.is_random, row.a, row.b): row["count"] for row in counted}
    starts: dict[tuple, int] = {}
    for (flag, a, _), n in counts.items():
        starts[flag, a] = starts.get((flag, a), 0) + n

    def chance(flag: bool, a: int, b: int) -> float:
        return log((counts.get((flag, a, b), 0) + 0.5) / (starts.get((flag, a), 0) + 0.5 * 66))

    return [chance(True, a, b) - chance(False, a, b) for a in range(_CODES) for b in range(_CODES)]


def fitted_threshold(samples: DataFrame, ratios: list[float]) -> float:
    """The ratio from which a string counts as random, such that ``FALSE_ALARMS`` of the ordinary ``samples`` do; at least ``MIN_RATIO``."""
    ordinary = samples.where("not is_random and length(value) >= 16")
    found = ordinary.agg(F.percentile_approx(ratio_per_character(F.col("value"), ratios), 1 - FALSE_ALARMS, 10_000)).first()[0]
    return MIN_RATIO if found is None else max(MIN_RATIO, found)


def fit_secrets(docs: DataFrame) -> tuple[list[float], float]:
    """Ratios and threshold from the strings that ``docs`` label themselves; a fifth of them is held out for the threshold."""
    samples = labelled_strings(docs).distinct()
    held_out = F.pmod(F.xxhash64("value"), F.lit(5)) == 0
    ratios = train_ratios(samples.where(~held_out))
    return ratios, fitted_threshold(samples.where(held_out), ratios)


def ratio_per_character(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the characters of an ASCII string."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def step(done: Column, code: Column) -> Column:
        pair = F.get(table, done["last"] * _CODES + code)
        return F.struct((done["sum"] + pair).alias("sum"), code.alias("last"))

    total = F.aggregate(_codes(value), F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last")), step, lambda done: done["sum"])
    return total / F.length(value)


def ordinary_forms(word: Column) -> Column:
    """``word`` itself and identifiers of common forms with digits in them; the digits follow from the word's hash."""
    number = F.crc32(word.cast("binary"))
    digits = F.concat(number, F.crc32(F.reverse(word).cast("binary")))
    date = [(F.lit(1990) + number % 40).cast("string"), F.lpad((number % 12 + 1).cast("string"), 2, "0"), F.lpad((number % 28 + 1).cast("string"), 2, "0")]
    short = F.lower(F.substring(word, 1, 6))
    return F.array(
        word,
        digits,
        F.concat_ws("_", short, F.lit("id"), number),
        F.concat_ws("/", short, *date, F.concat_ws("-", word, short)),
        F.concat_ws("-", *date, word),
        F.concat(F.lit("get"), F.initcap(short), F.initcap(word), F.lit("By"), F.initcap(F.lit("id")), number % 10),
    )


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``value, is_random`` training strings that the texts label themselves.

    What an access key id, a long hexadecimal string or the value of a credential
    assignment holds is random; words of letters only are ordinary identifiers, and
    so are the names, paths, dates and numbers that ``ordinary_forms`` makes of them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    secret = F.concat(_matches(text, ASSIGN, 2), _matches(text, ACCESS), _matches(text, HEX))
    random = docs.select(F.explode(secret).alias("value")).where("length(value) >= 12")
    # possessive repeats keep no way back, so a very long chain of words needs no deep stack
    long_words = _matches(text, r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{10,}+(?:[_/-][A-Za-z]++)*+(?![A-Za-z0-9+/_=-])")
    ordinary = docs.select(F.explode(F.array_distinct(long_words)).alias("word")).distinct().select(F.explode(ordinary_forms(F.col("word"))).alias("value"))
    return random.select("value", F.lit(True).alias("is_random")).union(ordinary.select("value", F.lit(False).alias("is_random")))


def _replaced(text: Column, pattern: str, secret, by) -> Column:
    """``text`` with each match ``value`` of ``pattern`` for which ``secret(value)`` holds replaced by ``by(value)``.

    The text is put together again from the pieces between the matches, in time
    proportional to its length.
    """

    def piece(pair: Column) -> Column:
        value = pair["value"]
        return F.concat(pair["gap"], F.when(value.isNull(), "").when(secret(value), by(value)).otherwise(value))

    return F.when(F.size(_matches(text, pattern)) > 0, F.array_join(F.transform(_pieces(text, pattern), piece), "")).otherwise(text)


def _long_enough(value: Column) -> Column:
    return F.length(F.regexp_extract(value, ASSIGN, 2)) >= 6


#: The fixed patterns, and what their matches need besides.
_FIXED = ((ASSIGN, _long_enough), (ACCESS, lambda value: F.lit(True)), (HEX, lambda value: F.lit(True)))


def find_secrets(docs: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` plus ``secrets``: all spans as ``start, kind, end`` in order (``kind`` indexes ``KINDS``).

    Positions count code points and ends are exclusive.  A null text has no
    spans.  Random strings are looked for in what the fixed patterns leave.  A
    column already named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def accepted(within: Column, pattern: str, kind: int, needs) -> Column:
        return F.filter(_spans(within, pattern, kind), lambda x: needs(x["value"]))

    fixed = [accepted(text, pattern, kind, needs) for kind, (pattern, needs) in enumerate(_FIXED)]
    rest = text
    for pattern, needs in _FIXED:
        rest = _once(rest, lambda left: _replaced(left, pattern, needs, lambda value: F.repeat(F.lit(" "), F.length(value))))
    random = _once(rest, lambda left: accepted(left, CANDIDATE, 3, lambda value: ratio_per_character(value, ratios) >= min_ratio))
    spans = F.transform(F.array_sort(F.concat(*fixed, random)), lambda x: F.struct(x["start"], x["kind"], x["end"]))
    return docs.withColumn("secrets", spans)


def mask_secrets(docs: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other columns and texts stay as they are.

    The patterns are masked one after the other, random strings last, so what two
    patterns share is replaced once.
    """
    for pattern, needs in (*_FIXED, (CANDIDATE, lambda value: ratio_per_character(value, ratios) >= min_ratio)):
        docs = docs.withColumn("text", _replaced(F.col("text"), pattern, needs, lambda value: F.lit(mask)))
    return docs


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the patterns' spans and all spans as text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, *fit_secrets(docs))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(3)), F.sha2(listed(F.filter("secrets", lambda x: x["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
