"""Groups spelling variants: words one edit apart, found through variable-length grams.

*Dictionary.*  All two-letter grams of the vocabulary belong to it; a gram that
occurs in more than ``FREQUENT`` of the words is too common to tell them apart, so
all its extensions by one letter belong too, up to ``LONGEST`` letters.  The
dictionary is therefore described by its frequent grams alone, of which there can be
only a few thousand whatever the vocabulary.

*Decomposition.*  A word has one gram for each letter it can start at: the longest
one in the dictionary.

*Affected grams.*  An edit at a letter changes only grams that reach it: those
starting at it, and those before it whose text up to the edit goes on in the
dictionary.  That bounds, for each word and place, the run of grams an edit may
affect; all others stay in the word's variant, at the same distance from its start or
end.

*Merging.*  A near word is thus on the lists of all unaffected grams of some place.
Instead of reading the lists and counting, each word is filed once for every place
under one key for all its unaffected grams there, and words that meet under a key are
verified letter by letter.  Any dictionary gives the same links, only at other cost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downledger.llm.texts import spooled

#: Letters and occurrences that a word needs, and how many times more frequent its standard form is.
MIN_LETTERS, MIN_OCCURRENCES, FORM_RATIO = 7, 2, 10
#: Share of the words that makes a gram frequent, and letters of the longest grams.
FREQUENT, LONGEST = 0.01, 4
#: Words longer than this are found by their halves, as they would be filed at too many places.
LONG_WORD = 64
#: One run in this many loses a letter before it is counted.
DAMAGED = 31
_FLUSH = 300_000

#: Latin-1 codes: A-Z are lower-cased, letters and U+00C0 to U+00FF stay, all else parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of ``A-Za-z`` and U+00C0 to U+00FF, A-Z lower-cased, in Latin-1."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split() if text else []


def counted_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """``word, n`` over all texts of ``docs``.

    A run whose CRC-32 together with the document's id is divisible by
    ``DAMAGED`` loses one letter first, as a typing error would.  Null texts have
    no words; a null id counts as an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                runs = [run for run in letter_runs(text) if len(run) >= min_letters]
                total.update(runs)
                start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                cut = {}
                for run in set(runs):
                    code = crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
                    if code % DAMAGED == 0:
                        at = code % len(run)
                        cut[run] = run[:at] + run[at + 1 :]
                for run in filter(cut.__contains__, runs) if cut else ():
                    total[run] -= 1
                    total[cut[run]] += 1
                if len(total) > _FLUSH:
                    yield counted(total)
                    total.clear()
        yield counted(total)

    def counted(total: Counter[bytes]) -> pa.RecordBatch:
        kept = {word.decode("latin-1"): n for word, n in total.items() if n and len(word) >= min_letters}
        return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_occurrences)


def frequent_grams(words: DataFrame, share: float = FREQUENT, longest: int = LONGEST) -> frozenset[str]:
    """Grams of two to ``longest - 1`` letters in more than ``share`` of the words that are not long."""
    short = words.where(F.length("word") <= LONG_WORD)
    grams = [
        F.transform(F.sequence(F.lit(1), F.length("word") - size + 1), lambda at, size=size: F.substring(F.col("word"), at, F.lit(size)))
        for size in range(2, longest)
    ]
    least = share * short.count()
    found = short.select(F.explode(F.array_distinct(F.concat(*grams))).alias("gram")).groupBy("gram").count()
    return frozenset(row.gram for row in found.where(F.col("count") > least).collect())


class GramDictionary:
    """Variable-length grams, described by the ones that go on."""

    def __init__(self, frequent: frozenset[str], longest: int = LONGEST):
        self.frequent, self.longest = frequent, longest

    def gram_ends(self, word: str) -> list[int]:
        """Where the longest gram starting at each letter ends; the last letter starts none."""
        ends = []
        for start in range(len(word) - 1):
            end = start + 2
            while end < len(word) and end - start < self.longest and word[start:end] in self.frequent:
                end += 1
            ends.append(end)
        return ends

    def unaffected(self, word: str) -> Iterator[tuple[int, int]]:
        """For an edit at each letter, and at the end: the place, and how far the grams before it that it cannot affect reach."""
        ends = self.gram_ends(word)
        for at in range(len(word) + 1):
            first = max(0, at - self.longest + 1)
            while first < at - 1 and word[first:at] not in self.frequent:
                first += 1
            yield at, max(ends[:first], default=0)


def _filed(words: DataFrame, grams: GramDictionary) -> DataFrame:
    """``key, at, cut, word, n``: every word at all its places.

    With ``cut`` the letter at the place is the edited one; without it the edit
    lies before that letter, where the other word has one more.
    """
    shared = words.sparkSession.sparkContext.broadcast(grams)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = xxhash.xxh64_intdigest
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                found = []
                for word, n in zip(*(column.to_pylist() for column in batch.slice(i, 2000).columns), strict=True):
                    for at, reach in shared.value.unaffected(word):
                        before = f"{at} {word[:reach]} "
                        found.append((key(before + word[at:]), at, False, word, n))
                        if at < len(word):
                            found.append((key(before + word[at + 1 :]), at, True, word, n))
                keys, *others = zip(*found, strict=True)
                kinds = pa.int32(), pa.bool_(), pa.string(), pa.int64()
                columns = [pa.array(keys, pa.uint64()).view(pa.int64()), *map(pa.array, others, kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "at", "cut", "word", "n"])

    return words.select("word", "n").mapInArrow(rows, "key long, at int, cut boolean, word string, n long")


def _short_links(words: DataFrame, grams: GramDictionary) -> DataFrame:
    filed = _filed(words.where(F.length("word") <= LONG_WORD), grams)
    left = filed.where("cut").select("key", F.col("at").alias("place"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    right = filed.select("key", "at", "cut", F.col("word").alias("b"), F.col("n").alias("n_b"))
    # the words equal each other but for the letter at the place; of a run of equal letters the last one is the edited one
    rest = "substring(b, at + 2)", "substring(b, at + 1)"
    same = "place = at and substring(a, 1, at) = substring(b, 1, at) and substring(a, at + 1, 1) != substring(b, at + 1, 1)"
    met = left.join(right, "key").where(same)
    return met.where(f"substring(a, at + 2) = if(cut, {rest[0]}, {rest[1]}) and (not cut or a < b)").select("a", "n_a", "b", "n_b")


def _long_links(words: DataFrame) -> DataFrame:
    """Links of words over ``LONG_WORD`` letters: one edit leaves one half of the shorter word as it is."""
    long = words.where(F.length("word") >= LONG_WORD)

    def halves(size: Column, whole: Column) -> Column:
        half = F.floor(size / 2).cast("int")
        parts = F.substring("word", F.lit(1), half), F.substring(F.col("word"), whole - (size - half) + 1, size - half)
        return F.array(*(F.xxhash64(size, F.lit(side), part) for side, part in enumerate(parts)))

    whole = F.length("word")
    own = long.select(F.explode(halves(whole, whole)).alias("key"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    probes = F.concat(halves(whole, whole), halves(whole - 1, whole))
    met = long.select(F.explode(probes).alias("key"), F.col("word").alias("a"), F.col("n").alias("n_a")).join(own, "key")
    apart = "a != b and (length(a) > length(b) or a < b)"
    near = met.where(f"length(a) > {LONG_WORD} and {apart}").where(F.levenshtein("a", "b", 1) == 1)
    return near.select("a", "n_a", "b", "n_b").distinct()


def near_words(words: DataFrame, share: float = FREQUENT, longest: int = LONGEST) -> DataFrame:
    """``a, n_a, b, n_b``: every pair of different ``word`` values one inserted, deleted or replaced letter apart, once.

    ``words`` has one row per word, with its count ``n``.
    """
    grams = GramDictionary(frequent_grams(words, share, longest), longest)
    return _short_links(words, grams).union(_long_links(words))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` ends.

    Every form occurs ``FORM_RATIO`` times as often as its word, so chains are
    short; each step doubles the distance that all words have come.
    """
    roots = spooled(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = spooled(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def variant_forms(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``words`` (``word, n``).

    ``form`` is the near word that occurs most (of equally frequent ones the
    first in code-point order), if it occurs ``FORM_RATIO`` times as often.
    """
    links = spooled(near_words(words))
    both = links.union(links.select("b", "n_b", "a", "n_a"))
    best = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), "b")).alias("best"))
    joined = words.join(best, "word", "left")
    standard = -F.col("best.less") >= FORM_RATIO * F.col("n")
    formed = spooled(
        joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(standard, F.col("best.b")).alias("form"),
            F.when(standard, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard form, root form and near words of every repeated word of the documents."""
    return variant_forms(spooled(counted_words(spark.read.parquet(f"{data_dir}/documents.parquet"))))
