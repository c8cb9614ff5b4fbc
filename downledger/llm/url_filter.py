"""URL filter over a sorted array of 64-bit digests.

A rule is a host and the start of a path, such as ``example.com/en/``; it fits
that host and its subdomains when the url's path starts with the rule's path.
The longest fitting rule decides (of equally long ones, that of the more
specific host), and a url that no rule fits gets the default verdict.

The rules become one file: their xxhash64 digests in sorted order, beside the
full rule texts.  Executors fetch the file once and memory-map it, so all Python
workers of a machine share its pages.  The candidate rules of a batch of urls
(every parent host with every path length that occurs in a rule) are looked up
with one vectorised binary search, and a hit counts only if the stored text
equals the candidate, so digest collisions cannot change a verdict.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from downledger.session import checkpoint_root

#: Rules of the page filter: verdict, host and path prefix.
PAGE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


class DigestArray:
    """Rules as sorted xxhash64 digests plus their full texts, in one memory-mappable array."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.path_lengths = np.unique(table["path_length"]).tolist()

    @staticmethod
    def build(rules: Iterable[tuple[str, str]]) -> np.ndarray:
        """One record per rule text; the last verdict given for a text counts."""
        verdicts = {rule.encode(): verdict.encode() for verdict, rule in rules}
        rows = sorted((xxhash.xxh64_intdigest(rule), rule, verdict) for rule, verdict in verdicts.items())
        width = max([1, *map(len, verdicts)])
        kind = [("digest", "<u8"), ("path_length", "<u4"), ("rule", f"S{width}"), ("verdict", "S8")]
        return np.array([(d, len(r) - r.find(b"/"), r, v) for d, r, v in rows], dtype=kind)

    def find(self, candidates: list[bytes]) -> np.ndarray:
        """Row of each candidate text, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        wanted = np.array(candidates, dtype=object)
        at, found = np.searchsorted(self.table["digest"], digests), np.full(len(candidates), -1)
        open_ = np.arange(len(candidates))
        while len(open_):  # a second pass only where different texts share a digest
            open_ = open_[at[open_] < len(self.table)]
            open_ = open_[self.table["digest"][at[open_]] == digests[open_]]
            same = self.table["rule"][at[open_]].astype(object) == wanted[open_]
            found[open_[same]] = at[open_[same]]
            open_ = open_[~same]
            at[open_] += 1
        return found

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list, list]:
        """Deciding rule and its verdict for each url; None where no rule fits."""
        candidates, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            host, path = host.encode(), path.encode()
            parents = [host]
            while (dot := parents[-1].find(b".")) >= 0:
                parents.append(parents[-1][dot + 1 :])
            fitting = [parent + path[:n] for parent in parents for n in self.path_lengths if n <= len(path)]
            fitting.sort(key=len, reverse=True)  # stable: the more specific host stays first
            candidates += fitting
            owner += [i] * len(fitting)
        rules, verdicts = [None] * len(hosts), [None] * len(hosts)
        for i, row in zip(owner, self.find(candidates).tolist(), strict=True):
            if row >= 0 and rules[i] is None:
                rules[i] = self.table["rule"][row].decode()
                verdicts[i] = self.table["verdict"][row].decode()
        return rules, verdicts


def _publish(spark: SparkSession, table: np.ndarray) -> str:
    """Write the array to the shared folder and hand it to every executor; returns its file name."""
    import io

    content = io.BytesIO()
    np.save(content, table)
    name = f"url-rules-{hashlib.sha256(content.getvalue()).hexdigest()[:32]}.npy"
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{name}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(target):
        stream = files.create(target)
        stream.write(content.getvalue())
        stream.close()
    spark.sparkContext.addFile(target.toString())
    return name


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    ``rules`` is a curated list of ``(verdict, rule)`` pairs, a rule holding at
    least one ``/``.  A null url, or one without ``://``, has an empty host and
    path, fits no rule and gets ``default``.  Every input row is returned once,
    repeated ones too; columns named like an added one are replaced.
    """
    name = _publish(pages.sparkSession, DigestArray.build(rules))
    parts = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}).drop("rule", "verdict")

    def run(batches):
        index = DigestArray(np.load(SparkFiles.get(name), mmap_mode="r"))
        for batch in batches:
            columns = {key: batch.column(batch.schema.get_field_index(key)).to_pylist() for key in ("host", "path")}
            found, verdicts = index.judge(columns["host"], columns["path"])
            added = [pa.array(found, pa.string()), pa.array([v or default for v in verdicts], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "rule", "verdict"])

    return parts.mapInArrow(run, StructType([*parts.schema.fields]).add("rule", StringType()).add("verdict", StringType()))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the page rules on every page's url."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
