"""Benchmark passages inside documents, by a prefix-filtered join.

A benchmark item is cut into windows of a fixed number of words; a document is
hit where a window occurs in it word for word.  Since a window must be contained
whole, its rarest word is a necessary prefix: a document without that word
cannot hold the window.  So each window is filed under its word that is rarest
in the documents, only those words are looked up in a text, and a match is
aligned by the word's position in the window, bounded by the text's ends, and
verified word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from downledger.llm.texts import keep_texts, spooled, with_text_columns

WINDOW_WORDS = 10
#: Words of the items whose windows are in memory at once; a larger benchmark takes further passes over the texts.
WORDS_AT_ONCE = 1_000_000

#: Words are runs of digits, letters a-z and anything beyond ASCII; A-Z are lower-cased.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words of ``text`` without punctuation, as UTF-8 bytes; a null text has none."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


def item_windows(text: str | None, width: int = WINDOW_WORDS) -> list[tuple[bytes, ...]]:
    """All runs of ``width`` words; a shorter text that has words is one window."""
    words = plain_words(text)
    return [tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []


class WindowIndex:
    """Windows of benchmark items, filed under their rarest word."""

    def __init__(self, items: list[tuple[object, str | None]], frequency: dict[bytes, int], width: int = WINDOW_WORDS):
        owners = defaultdict(set)
        for item, text in items:
            for window in item_windows(text, width):
                owners[window].add(item)
        # by rarest word, then by its place and the window's length: few tables, whatever the number of windows
        self.filed = defaultdict(lambda: defaultdict(dict))
        for window, holders in owners.items():
            at = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i], i))
            self.filed[window[at]][at, len(window)][window] = holders
        self.filed = {word: dict(tables) for word, tables in self.filed.items()}

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges that window occurrences cover in ``words``, and the items they belong to."""
        wanted = self.filed.keys() & set(words)
        spans, items = [], set()
        for i, word in enumerate(words) if wanted else ():
            if word in wanted:
                for (at, length), windows in self.filed[word].items():
                    start = i - at
                    holders = windows.get(tuple(words[start : start + length])) if start >= 0 else None
                    if holders:
                        spans.append((start, start + length))
                        items |= holders
        return _merged(spans), items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as ``spans``, as ranges in order that do not overlap."""
    apart: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if apart and start <= apart[-1][1]:
            apart[-1] = apart[-1][0], max(apart[-1][1], stop)
        else:
            apart.append((start, stop))
    return apart


def word_frequencies(docs: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each of the ``wanted`` words occurs in all texts of ``docs``."""

    def count(batches):
        total = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total.update(filter(wanted.__contains__, plain_words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], names=["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word binary, n long")
    return {bytes(row.word): row.n for row in counted.groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator()}


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str | None]]]:
    """All items in blocks of about ``WORDS_AT_ONCE`` words, at least one block; an item is never split."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        words = len(plain_words(row.text))
        if block and size + words > WORDS_AT_ONCE:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += words
    yield block


def _passes(docs: DataFrame, benchmark: DataFrame, width: int, one_pass: Callable[[DataFrame, Broadcast], DataFrame]) -> DataFrame:
    """``one_pass`` applied to ``docs`` with the index of each block in turn.

    The rows are stored between passes, so that a task never holds two indexes.
    """
    done = None
    for block in _blocks(benchmark):
        frequency = word_frequencies(docs, {word for _, text in block for word in plain_words(text)})
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex(block, frequency, width))
        done = one_pass(docs if done is None else spooled(done), index)
    return done


def mark_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit`` (words inside any window occurrence) and ``items``.

    ``items`` lists, as sorted texts, the distinct non-null ids of the items with
    an occurring window.  Null and empty texts have no words and hit nothing, on
    either side.  Columns named like an added one are replaced.
    """
    ranges = ArrayType(StructType().add("start", "long").add("stop", "long"))
    added = StructType().add("n_words", "long").add("_ranges", ranges).add("_items", ArrayType(StringType()))
    kinds = pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.list_(pa.string())

    def one_pass(rows: DataFrame, index: Broadcast) -> DataFrame:
        def compute(texts):
            columns: tuple[list, list, list] = [], [], []
            for words in map(plain_words, texts):
                spans, items = index.value.find(words)
                row = len(words), [{"start": a, "stop": b} for a, b in spans], [str(item) for item in items if item is not None]
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            return [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]

        found = with_text_columns(rows, compute, added)
        return found.withColumns({"_hit": F.concat("_hit", "_ranges"), "items": F.concat("items", "_items")}).drop("_ranges", "_items")

    def count(done: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], done["end"]))
        return F.struct((done["n"] + fresh).alias("n"), F.greatest(done["end"], span["stop"]).alias("end"))

    start = docs.drop("n_hit").withColumns({"_hit": F.array().cast(ranges), "items": F.array().cast("array<string>")})
    marked = _passes(start, benchmark, width, one_pass)
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    n_hit = F.aggregate(F.array_sort("_hit"), nothing, count, lambda done: done["n"])
    return marked.withColumns({"n_hit": n_hit, "items": F.array_sort(F.array_distinct("items"))}).drop("_hit")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark window, with all their columns."""

    def one_pass(rows: DataFrame, index: Broadcast) -> DataFrame:
        return keep_texts(rows, lambda texts: [not index.value.find(plain_words(text))[0] for text in texts])

    return _passes(docs, benchmark, width, one_pass)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return mark_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
