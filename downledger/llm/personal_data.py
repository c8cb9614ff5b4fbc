"""Personal data in texts, learned from labelers that vote instead of from labelled examples.

Strict patterns find e-mail and network addresses, payment cards and international
phone numbers; what they find always counts.  Looser patterns add *candidates*:
addresses written around the ``@`` sign, other long numbers (also those that a strict
pattern ran together with the number beside them), and names after a title or given
name.  Each candidate and each strict find is voted on by labelers that know
one thing each: its form, a gazetteer, the words around it, a check digit, and what
touches it.  A labeler says yes, no, or nothing.

Expectation-maximisation estimates from the agreement of the votes how reliable each
labeler is and how likely each span is personal.  Those probabilities train the final
classifier, a logistic regression on the span's own features, which decides about the
candidates.  Votes and features take few values, so all documents' spans are summed up
in one small table of counts, and the models are fitted on that table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downledger.llm.texts import spooled, with_text_columns

#: Kinds of spans; the first four are found by strict patterns, the others by the model.
KINDS = ("email", "ip", "card", "phone", "written_email", "number", "name")
STRICT = 4

#: Gazetteers: ends of host names, country calling codes, given names.
HOST_ENDS = frozenset("com org net edu gov io info biz eu uk de fr es it nl pt pl ch at be se no dk fi ie us ca mx br ar jp cn in au nz".split())
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49", "52", "54", "55", "61", "81", "82", "86", "90", "91", "98")
GIVEN_NAMES = frozenset(
    "Alexander Alice Andrea Andrew Anna Antonio Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma Francisco George "
    "Hans Helen Isabel Jacques James Jean Jennifer John Jose Joseph Juan Julia Karl Klaus Laura Linda Louis Lucas Manuel Maria Marie "
    "Mark Martin Mary Michael Nicolas Olivia Patricia Paul Peter Philippe Pierre Richard Robert Sarah Sophie Stefan Susan Thomas William".split()
)
#: Words near personal data, and near other numbers and capitalised words.
PERSONAL_CUES = frozenset("email mail contact phone telephone tel call fax mobile cell card visa mastercard credit account reach write name customer telefon correo teléfono téléphone courriel".split())
OTHER_CUES = frozenset("version release section chapter page pages isbn issn item order serial model part figure table equation copyright license total price commit build doi".split())

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WRITTEN = re.compile(r"[A-Za-z0-9._%+-]{1,64}+ ?[\[({] ?(?:at|AT) ?[\])}] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[\[({] ?(?:dot|DOT) ?[\])}]) ?[A-Za-z0-9-]{1,63}+){1,4}+")
_CALLED = r"(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-]{1,2}[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"
_FOURS = r"[0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9])"
_NUMBER = re.compile(rf"{_FOURS}|{_CALLED}|[0-9]{{7,}}+")
_STRETCH = re.compile(r"[0-9+(][0-9 ().+-]{5,}+")
_SHAPED = re.compile(rf"{_FOURS}|{_CALLED}|[0-9]{{13,19}}")
_NAME = re.compile(r"((?:Mrs?|Ms|Dr|Prof|Herr|Frau|Señora?|Monsieur|Madame)\b\.? )?([A-Z][a-z]{2,20}) ([A-Z][a-zß-ÿ]{1,20})")
_WORD = re.compile(r"[^\W\d_]+")


def luhn(digits: str) -> bool:
    """Whether the check digit at the end of ``digits`` is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def strict_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """``kind, start, end`` of what the strict patterns find, leftmost and without overlaps in each kind."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield 0, start, done
        at = text.find("@", done)
    for match in _DOTTED.finditer(text):
        if match.group().count(".") >= 3:
            start, parts = match.start(), match.group().split(".")
            for i in range(0, len(parts) - 3, 4):
                end = start + sum(map(len, parts[i : i + 4])) + 3
                if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in parts[i : i + 4]):
                    yield 1, start, end
                start = end + 1
    for match in _GROUPED.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := _digits(match.group())) <= 19 and luhn(digits):
            yield 2, *match.span()
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= len(_digits(match.group())) <= 15:
                yield 3, *match.span()


def loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """``kind, start, end`` of further candidates; they may overlap strict spans and each other."""
    if "at" in text and any(mark in text for mark in "[({"):
        yield from ((4, *match.span()) for match in _WRITTEN.finditer(text))
    for stretch in _STRETCH.finditer(text):  # quick to find, and no number crosses its ends
        yield from ((5, *match.span()) for match in _NUMBER.finditer(text, *stretch.span()))
    yield from ((6, *match.span()) for match in _NAME.finditer(text) if match.group(1) or match.group(2) in GIVEN_NAMES)


def _free(spans: list[tuple[int, int, int]], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those of ``spans``, by start, that touch neither an earlier one nor one of ``taken``."""
    blocked = sorted((start, end) for _, start, end in taken)
    free, reach, i, covered = [], 0, 0, 0
    for span in sorted(spans, key=lambda span: (span[1], span[0])):
        while i < len(blocked) and blocked[i][0] < span[2]:
            covered = max(covered, blocked[i][1])
            i += 1
        if max(covered, reach) <= span[1]:
            free.append(span)
            reach = span[2]
    return free


def cue(text: str, start: int, end: int) -> int:
    """1 if a word close to the span goes with personal data, -1 if one goes with other things, else 0."""
    near = {word.lower() for word in _WORD.findall(text[max(0, start - 40) : start] + " | " + text[end : end + 20])}
    return 1 if near & PERSONAL_CUES else -1 if near & OTHER_CUES else 0


def votes(text: str, kind: int, start: int, end: int) -> list[int]:
    """What each labeler says about a span: 1 personal, -1 not, 0 nothing."""
    value, digits = text[start:end], _digits(text[start:end])
    if kind == 5:
        form = 1 if _SHAPED.fullmatch(value) else -1
    else:
        form = 1 if kind < STRICT or kind == 4 else 0
    if kind in (0, 4):
        known = 1 if re.split(r"[^A-Za-z0-9]+", value.rstrip("])} "))[-1].lower() in HOST_ENDS else -1
    elif kind == 1:
        known = -1 if value.split(".")[0].lstrip("0") in ("", "127", "255") else 1
    elif kind == 3:
        known = 1 if digits.startswith(CALLING_CODES) else -1
    elif kind == 6:
        known = 1 if any(word in GIVEN_NAMES for word in value.split()) else 0
    else:
        known = 1 if len(digits) >= 13 and digits[0] in "3456" else 0
    check = 0 if kind not in (2, 5) or len(digits) < 13 else 1 if luhn(digits) else -1
    sides = text[max(0, start - 1) : start] + text[end : end + 1]
    touch = -1 if any(c.isalnum() or c in "_=/#$€%" for c in sides) else 1
    return [form, known, cue(text, start, end), check, touch]


LABELERS = 5
#: A span has one feature of each group: kind, number of digits, groups of digits, words around it, start.
FEATURE_GROUPS, FEATURES = 5, len(KINDS) + 6 + 3 + 3 + 2


def features(text: str, kind: int, start: int, end: int) -> list[int]:
    """Numbers of the features that the span has."""
    value = text[start:end]
    n, first = len(_digits(value)), len(KINDS)
    size = sum(n >= limit for limit in (1, 7, 10, 13, 16))
    groups = min(2, len(re.findall("[0-9]+", value)) // 2)
    return [kind, first + size, first + 6 + groups, first + 10 + cue(text, start, end), first + 12 + (start == 0 or text[start - 1].isspace())]


@dataclass
class SpanModel:
    """Reliabilities of the labelers and weights of the final classifier."""

    yes_if_personal: np.ndarray  # share of each labeler's votes that are yes
    yes_if_not: np.ndarray
    weights: np.ndarray  # one per feature

    @staticmethod
    def fit(said: np.ndarray, active: np.ndarray, n: np.ndarray, rounds: int = 50) -> SpanModel:
        """Both models from distinct rows of votes and feature numbers, each standing for ``n`` spans.

        A labeler that says nothing tells nothing.  All start as right in three of
        four cases, so the two classes cannot swap.
        """
        kinds = active[:, 0]
        yes, no = np.full(LABELERS, 0.75), np.full(LABELERS, 0.25)
        personal, share = np.full(len(n), 0.5), np.full(len(KINDS), 0.5)
        for _ in range(rounds):
            agree = (said == 1) @ np.log(yes / no) + (said == -1) @ np.log((1 - yes) / (1 - no))
            personal = 1 / (1 + np.exp(-np.log(share / (1 - share))[kinds] - agree))
            yes = ((n * personal) @ (said == 1) + 3) / ((n * personal) @ (said != 0) + 4)
            no = ((n * (1 - personal)) @ (said == 1) + 1) / ((n * (1 - personal)) @ (said != 0) + 4)
            share = (np.bincount(kinds, n * personal, len(KINDS)) + 1) / (np.bincount(kinds, n, len(KINDS)) + 2)
        present = np.zeros((len(n), FEATURES))
        present[np.arange(len(n))[:, None], active] = 1
        weights = np.zeros(FEATURES)
        for _ in range(25):  # Newton steps of a logistic regression on the estimated probabilities
            guess = 1 / (1 + np.exp(-present @ weights))
            slope = present.T @ (n * (personal - guess)) - weights
            curve = (present.T * (n * guess * (1 - guess))) @ present + np.eye(FEATURES)
            weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
        return SpanModel(yes, no, weights)


_SPANS = "_spans array<struct<kind:int,start:int,`end`:int,votes:array<int>,features:array<int>>>"


def labelled_spans(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``_spans``: strict spans and candidates by kind and start, with their votes and features."""
    integers = pa.list_(pa.int32())
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("votes", integers), ("features", integers)]))

    def compute(texts):
        column = []
        for text in texts:
            strict = list(strict_spans(text)) if text else []
            spans = sorted(strict + _free(list(loose_spans(text)), strict)) if text else []
            column.append([{"kind": k, "start": a, "end": b, "votes": votes(text, k, a, b), "features": features(text, k, a, b)} for k, a, b in spans])
        return [pa.array(column, kind)]

    return with_text_columns(docs, compute, StructType.fromDDL(_SPANS))


def train_spans(labelled: DataFrame) -> SpanModel:
    """The model of all spans in ``labelled``, from one table of counts per different votes and features."""
    spans = labelled.select(F.explode("_spans").alias("s")).groupBy("s.votes", "s.features").count().collect()
    said = np.array([row.votes for row in spans], int).reshape(-1, LABELERS)
    active = np.array([row.features for row in spans], int).reshape(-1, FEATURE_GROUPS)
    return SpanModel.fit(said, active, np.array([row["count"] for row in spans], float))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, plus ``personal``: all spans as ``kind, start, end``, by kind and start.

    ``kind`` indexes ``KINDS``; positions count code points and ends are exclusive.
    Null and empty texts have no spans.  Repeated rows are judged each, and a
    column already named ``personal`` is replaced.
    """
    labelled = spooled(labelled_spans(docs).drop("text", "personal"))
    weights = F.array(*map(F.lit, train_spans(labelled).weights.tolist()))

    def accepted(span: Column) -> Column:
        score = F.aggregate(span["features"], F.lit(0.0), lambda total, feature: total + F.get(weights, feature))
        return (span["kind"] < STRICT) | (score > 0)

    spans = F.transform(F.filter("_spans", accepted), lambda x: F.struct(x["kind"], x["start"], x["end"]))
    return labelled.withColumn("personal", spans).drop("_spans")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the strict spans, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("personal", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    strict = F.filter("personal", lambda x: x["kind"] < STRICT)
    return found.select("doc_id", *map(count, range(STRICT)), F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))
