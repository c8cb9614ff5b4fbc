"""Quality rules judged per document and per host.

A document fails by itself when it is too short or repeats itself.  Its host
(the ``source`` column) is judged by how often its documents fail each rule.
Raw rates of small hosts are noisy, so they are shrunk towards the collection:
a beta prior is fitted to the hosts' rates by moments, and the posterior mean
replaces the raw rate.  Documents of hosts that mostly fail a rule go too.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downledger.llm.texts import spooled, with_text_columns

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A host is rejected when its shrunk failure rate of any rule exceeds this.
MAX_HOST_RATE = 0.5
#: Documents that the prior weighs at least, so that one failure alone condemns no host.
MIN_PRIOR = 2.0

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SPACE = re.compile(r"[\x20\x09-\x0D]+")
_SYMBOLS = "#*$%&|<>"

#: Rules whose failures count against a host, as SQL conditions on the counts.
HOST_RULES = {
    "short": f"n_words < {MIN_WORDS}",
    "repetitive": f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
    "odd_words": "n_words > 0 and word_chars not between 2 * n_words and 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > n_words",
}


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line and _SPACE.sub("", line)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen, repeated = Counter(windows), bytearray(len(words))
    if len(seen) < len(windows):
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated[i : i + 3] = b"\1\1\1"
    return len(words), chars, sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)), sum(repeated)


def host_verdicts(counted: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``source, n_docs, host_rate, host_ok``: the worst shrunk failure rate of each host.

    The prior of each rule has the mean ``m`` of all documents and the spread of the
    hosts' rates (method of moments), less the noise that hosts of their sizes would
    show if all were alike.  With the prior's weight ``s``, a host with ``k`` failures
    in ``n`` documents gets ``(k + m * s) / (n + s)``; hosts that differ by noise only
    all get ``m``.  A null source is a host of its own.
    """
    fails = [F.sum(F.expr(f"cast({rule} as int)")).alias(name) for name, rule in HOST_RULES.items()]
    hosts = counted.groupBy("source").agg(F.count("*").alias("n_docs"), *fails)
    sums = [part for name in HOST_RULES for part in (F.sum(name).alias(name), F.sum(F.col(name) ** 2 / F.col("n_docs")).alias(f"{name}_squares"))]
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") ** 2).alias("docs_squares"), *sums).first()
    rates = []
    for name in HOST_RULES:
        mean, weight = prior_of_rates(total.hosts, total.docs or 0, total.docs_squares or 0, total[name] or 0, total[f"{name}_squares"] or 0)
        shrunk = (F.col(name) + mean * weight) / (F.col("n_docs") + weight) if weight < float("inf") else F.lit(mean)
        rates.append(shrunk)
    judged = hosts.withColumn("host_rate", F.greatest(*rates))
    return judged.select("source", "n_docs", "host_rate", (F.col("host_rate") <= max_rate).alias("host_ok"))


def prior_of_rates(hosts: int, docs: float, docs_squares: float, fails: float, squares: float) -> tuple[float, float]:
    """Mean and weight of the beta prior.

    ``docs_squares`` sums the squared sizes of the hosts, ``squares`` each host's
    squared failures over its size.  The weight is at least ``MIN_PRIOR`` documents.
    """
    mean = fails / docs if docs else 0.0
    noise, room = mean * (1 - mean), docs - docs_squares / docs - (hosts - 1) if docs else 0.0
    if noise <= 0 or room <= 0:
        return mean, float("inf")
    likeness = ((squares - mean**2 * docs) / noise - (hosts - 1)) / room
    return mean, max(MIN_PRIOR, 1 / likeness - 1) if likeness > 0 else float("inf")


def judge_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source``, the counts, ``base_failed``, ``host_rate`` and ``kept`` for every row of ``docs``.

    A null or empty text has zero counts and fails as too short.  Repeated
    rows are judged each.  Only host verdicts are joined back, on narrow rows;
    a host with a large share of the rows is split by Spark's skew join.
    """
    schema = StructType()
    for name in _COUNTS:
        schema = schema.add(name, "long")

    def compute(texts):
        columns = zip(*map(text_counts, texts), strict=True)
        return [pa.array(column, pa.int64()) for column in columns]

    counted = spooled(with_text_columns(docs.select("doc_id", "source", "text"), compute, schema).drop("text"))
    hosts = host_verdicts(counted).select(F.col("source").alias("host"), "host_rate", "host_ok")
    failed = F.expr(f"({HOST_RULES['short']}) or ({HOST_RULES['repetitive']})")
    return (
        counted.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("host_ok"))
        .select("doc_id", "source", *_COUNTS, "base_failed", "host_rate", "kept")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
