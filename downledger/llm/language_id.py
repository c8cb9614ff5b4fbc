"""Language identification by unigram piece models summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The likelihood of a word is the sum over all ways to cut it into pieces of the
product of their probabilities, which a forward recursion over the word's
characters computes without listing the cuts.  Piece probabilities are learned
by expectation maximisation: a forward-backward pass gives the expected count
of each piece in the words of a language.

A task handles all words of one length together, so the recursions run as array
operations whatever the text's length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downledger.llm.piece_codec import default_model
from downledger.llm.texts import id_hash, with_text_columns

#: Different texts per language that the models are fitted on, taken in hash order.
TRAINING_DOCS = 600
ROUNDS = 3
#: Characters of a word that are learned from together; longer words are cut into stretches.
_STRETCH = 63
UNKNOWN = "und"
_FLOOR = 1e-9
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _keys(chars: np.ndarray, length: int, shorter: np.ndarray | None) -> np.ndarray:
    """64-bit keys of all substrings of ``length`` characters, from those one character shorter."""
    new = chars[:, length - 1 :].astype(np.uint64) + np.uint64(1)
    return new * _FACTOR if shorter is None else (shorter[:, :-1] ^ (shorter[:, :-1] >> np.uint64(29))) * _FACTOR + new * _FACTOR


class PieceVocabulary:
    """Finds which substrings of many equally long words are pieces."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces) + 1  # the last id stands for a character that is no piece
        groups = defaultdict(list)
        for i, piece in enumerate(pieces):
            groups[len(piece)].append((i, piece))
        self.longest = max(groups, default=1)
        self.tables = {}
        for length, members in groups.items():
            chars, keys = _chars([piece for _, piece in members]), None
            for k in range(1, length + 1):
                keys = _keys(chars, k, keys)
            order = np.argsort(keys[:, 0])
            self.tables[length] = keys[order, 0], np.array([i for i, _ in members])[order]

    def lattice(self, words: list[str]) -> list[tuple[int, np.ndarray]]:
        """``(length, ids)`` for each piece length; ``ids[w, s]`` is the piece at ``s`` of word ``w``, or -1."""
        chars, keys, found = _chars(words), None, []
        for length in range(1, min(self.longest, chars.shape[1]) + 1):
            keys = _keys(chars, length, keys)
            known, ids = self.tables.get(length, (np.zeros(0, np.uint64), np.zeros(0, int)))
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                here = np.where(known[at] == keys, ids[at], -1)
            else:
                here = np.full(keys.shape, -1)
            if length == 1:
                here[here < 0] = self.size - 1
            found.append((length, here))
        return found


def _chars(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def forward(lattice: list, weights: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Scaled forward sums at each position, and the log-likelihood of each word under each language.

    ``weights[piece, language]`` are probabilities; its last row but one is the
    unknown character, its last row zero (id -1).  The sums of the positions
    still in reach are divided by their largest whenever they are extended, so
    words of any length neither underflow nor lose precision.
    """
    n, size = lattice[0][1].shape
    sums, logs = [np.ones((n, weights.shape[1]))], np.zeros((n, weights.shape[1]))
    for end in range(1, size + 1):
        here = sum(sums[end - length] * weights[ids[:, end - length]] for length, ids in lattice if length <= end)
        if end % 8 == 0:
            reach = range(max(0, end + 1 - len(lattice)), end)
            scale = np.maximum(here, 1e-280)
            here = here / scale
            logs += np.log(scale)
            for k in reach:
                sums[k] = sums[k] / scale
        sums.append(here)
        if end > len(lattice):
            sums[end - len(lattice) - 1] = None  # out of reach of every later piece
    return sums, logs + np.log(np.maximum(sums[-1], 1e-300))


def expected_counts(lattice: list, weights: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Expected number of each piece in words of one language that occur ``times`` times (words of up to 64 characters)."""
    n, size = lattice[0][1].shape
    # all segmentations of a word cover the same characters, so a factor per character changes no share but keeps long words in range
    lift = np.exp(-forward(lattice, weights[:, None])[1][:, 0] / size) if size > 32 else np.ones(n)
    lifts = {length: lift**length for length, _ in lattice}
    ahead, behind = np.zeros((size + 1, n)), np.zeros((size + 1, n))
    ahead[0] = behind[size] = 1
    for end in range(1, size + 1):
        ahead[end] = sum(ahead[end - length] * weights[ids[:, end - length]] * lifts[length] for length, ids in lattice if length <= end)
    for start in range(size - 1, -1, -1):
        behind[start] = sum(behind[start + length] * weights[ids[:, start]] * lifts[length] for length, ids in lattice if start + length <= size)
    share = times / np.maximum(ahead[size], 1e-300)
    counts = np.zeros(len(weights))
    for length, ids in lattice:
        for start in range(size - length + 1):
            mass = ahead[start] * weights[ids[:, start]] * lifts[length] * behind[start + length] * share
            counts += np.bincount(ids[:, start] % len(weights), mass, len(weights))
    return counts


def _lower_words(text: str) -> list[str]:
    return ["▁" + word for word in text.lower().split()]


def _by_length(words) -> list[list[str]]:
    groups = defaultdict(list)
    for word in words:
        groups[len(word)].append(word)
    return [group[i : i + 20_000] for group in groups.values() for i in range(0, len(group), 20_000)]


class LanguageModel:
    """Piece probabilities of each language; before reading a text, all languages count as equally likely."""

    def __init__(self, pieces: list[str], languages: list[str], weights: np.ndarray):
        self.vocabulary, self.languages, self.weights = PieceVocabulary(pieces), languages, weights

    def score(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Most probable language of each text and its probability."""
        counted = [Counter(_lower_words(text)) if text and any(map(str.isalpha, text)) else None for text in texts]
        logs = {}
        for group in _by_length(set().union(*filter(None, counted))):
            _, found = forward(self.vocabulary.lattice(group), self.weights)
            logs.update(zip(group, found, strict=True))
        names, scores = [], []
        for words in counted:
            if not words or not self.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = np.fromiter(words.values(), float) @ np.array([logs[word] for word in words])
            best = int(total.argmax())
            names.append(self.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return names, scores


def training_words(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """``lang, word, starts, n``: word counts of at most ``docs_per_language`` different texts of each language.

    Texts are taken in the order of their hash and each once, so copies crowd
    nothing out.  Only languages and hashes are shuffled to choose them, and each
    task passes on at most ``docs_per_language`` hashes of a language.  A run of
    more than 63 characters, as in languages written without spaces, is cut into
    stretches; ``starts`` is false for those after its first.
    """
    usable = labelled.select("lang", "text", F.xxhash64("text").alias("key")).where("lang is not null and trim(text) != ''")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = usable.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= docs_per_language).drop("place")
    texts = usable.join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"])
    stretches = F.regexp_extract_all(F.concat(F.lit(" "), F.lower("text")), F.lit(rf"\s?\S{{1,{_STRETCH}}}"), F.lit(0))
    found = texts.select("lang", F.explode(stretches).alias("found"))
    words = found.select("lang", F.regexp_replace("found", r"^\s", "").alias("word"), F.col("found").rlike(r"^\s").alias("starts"))
    return words.groupBy("lang", "word", "starts").agg(F.count("*").alias("n"))


def fit_languages(labelled: DataFrame, pieces: list[str], docs_per_language: int = TRAINING_DOCS, rounds: int = ROUNDS) -> LanguageModel:
    """Fit the piece models on ``text`` and ``lang`` of ``labelled``.

    At most ``docs_per_language`` different texts of each language are used; their
    word counts are gathered by Spark (long words in stretches).  Rows
    without text or language are ignored; without any other rows the model
    knows no language.
    """
    counts: dict[str, Counter[str]] = defaultdict(Counter)
    for row in training_words(labelled, docs_per_language).toLocalIterator():
        counts[row.lang]["▁" * row.starts + row.word] += row.n
    vocabulary, languages, models = PieceVocabulary(pieces), sorted(counts), []
    for lang in languages:
        known = counts[lang]
        lattices = [(vocabulary.lattice(g), np.array([known[w] for w in g], float)) for g in _by_length(sorted(known))]
        weights = np.append(np.full(vocabulary.size, 1 / vocabulary.size), 0.0)
        for _ in range(rounds):
            found = sum((expected_counts(lattice, weights, times) for lattice, times in lattices), np.zeros(len(weights)))
            found = found[:-1] + 1e-3
            weights = np.append(np.maximum(found / found.sum(), _FLOOR), 0.0)
        models.append(weights)
    stacked = np.array(models).T if models else np.zeros((vocabulary.size + 1, 0))
    return LanguageModel(pieces, languages, stacked)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` plus ``lang_pred`` and its probability ``score``.

    A text that is null or has no letter is ``und`` with score 0.  Columns named
    like an added one are replaced.  The model (some megabytes, fixed by the
    vocabulary) is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        names, scores = shared.value.score(texts)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return with_text_columns(docs, compute, StructType().add("lang_pred", "string").add("score", "double"))


@cache
def vocabulary_pieces(model_path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]


def document_languages(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = id_hash(F.col("doc_id")) % 4 == 2
    model = fit_languages(docs.where(~held_out), vocabulary_pieces(model_path or default_model()))
    named = identify_languages(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
