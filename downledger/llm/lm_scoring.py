"""Document scores from a hidden Markov language model and from a unigram baseline.

Tokens are grouped into classes: each of the most frequent tokens is a class of
its own, the others share classes by their last letters.  Latent states produce
classes, and a class produces its tokens by their smoothed counts, so the model
covers the whole vocabulary with few parameters.  Baum-Welch training sums the
expected transitions and emissions of whole training texts over all partitions; a
text is worked on in windows side by side, which are joined exactly.  The score of a
text is its exact likelihood, by the scaled forward recursion over all its tokens.

Token counts cover all training texts.  Frequent tokens' counts travel to the
tasks as a table of fixed size; the others are looked up by a join, whose keys
are rare by construction and so cannot be skewed.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from math import log, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from downledger.llm.texts import ascii_words, id_hash, spooled, with_text_columns

STATES, ROUNDS = 6, 4
#: Tokens worked on side by side; sets the speed only.
WINDOW = 64
#: Frequent tokens sent to the tasks, those of them that are classes of their own, and shared classes.
LEXICON, OWN_CLASSES, SHARED_CLASSES = 200_000, 1000, 500
SMOOTHING = 0.1
#: Closes every text; no word holds white space.
END = b"\n"
_FLUSH = 300_000


def token_counts(docs: DataFrame) -> DataFrame:
    """``token, n`` over all texts of ``docs``, each text closed by ``END``; counted in the tasks first."""

    def count(batches):
        total = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total.update(ascii_words(text))
                total[END] += 1
                if len(total) > _FLUSH:
                    yield _counted(total)
                    total.clear()
        yield _counted(total)

    return docs.select("text").mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _counted(total: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], names=["token", "n"])


@dataclass
class Lexicon:
    """Counts of the frequent tokens, and the tokens' classes."""

    counts: dict[bytes, int]
    own: dict[bytes, int]
    class_logs: np.ndarray  # log10 of the smoothed total of each class; 0 for the own classes

    def class_of(self, token: bytes) -> int:
        found = self.own.get(token)
        return found if found is not None else OWN_CLASSES + crc32(token[-3:]) % SHARED_CLASSES

    @staticmethod
    def of(counts: DataFrame) -> Lexicon:
        # the lowest frequency band from which on the tokens fit into the lexicon
        band = F.floor(F.log2("n") * 8)
        bands = counts.groupBy(band.alias("band")).agg(F.count("*").alias("tokens")).orderBy(F.desc("band")).collect()
        sizes = accumulate(row.tokens for row in bands)
        fitting = [row.band for row, size in zip(bands, sizes, strict=True) if size <= LEXICON]
        frequent = counts.where(band >= min(fitting, default=10**6)).toPandas().sort_values(["n", "token"], ascending=[False, True])
        known = dict(zip(map(bytes, frequent["token"]), frequent["n"].tolist(), strict=True))
        own = {token: i for i, token in enumerate(list(known)[:OWN_CLASSES])}
        shared = F.crc32(F.substring("token", -3, 3)) % SHARED_CLASSES
        totals = counts.groupBy(shared.alias("class")).agg((F.sum("n") + SMOOTHING * F.count("*")).alias("total")).collect()
        mass = np.full(SHARED_CLASSES, SMOOTHING)  # one unknown token in each class
        for row in totals:
            mass[row["class"]] += row.total
        for token in own:
            mass[crc32(token[-3:]) % SHARED_CLASSES] -= known[token] + SMOOTHING
        return Lexicon(known, own, np.concatenate([np.zeros(OWN_CLASSES), np.log10(np.maximum(mass, SMOOTHING))]))


def tokenised(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` without ``text``, with its classes and what the lexicon knows.

    ``classes`` packs one unsigned 16-bit class per token; ``n_frequent`` and
    ``frequent_log`` count the lexicon's tokens and sum the log10 of their
    smoothed counts; ``class_log`` sums the log10 of all tokens' probabilities
    within their classes, except for the counts of ``rare``, the other tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compute(texts):
        known, kinds = shared.value.counts, _Classes(shared.value)
        logs = _Logs(known)
        columns: list[list] = [[] for _ in range(5)]
        for text in texts:
            tokens = [*ascii_words(text), END]
            classes = np.fromiter(map(kinds.__getitem__, tokens), np.uint16, len(tokens))
            values = np.fromiter(map(logs.__getitem__, tokens), float, len(tokens))
            rare = [tokens[i] for i in np.nonzero(np.isnan(values))[0]]
            inside = np.nansum(values[classes >= OWN_CLASSES]) - shared.value.class_logs[classes].sum()
            row = classes.tobytes(), len(tokens) - len(rare), float(np.nansum(values)), float(inside), rare
            for column, value in zip(columns, row, strict=True):
                column.append(value)
        kinds_of = (pa.binary(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
        return [pa.array(column, kind) for column, kind in zip(columns, kinds_of, strict=True)]

    added = StructType().add("classes", "binary").add("n_frequent", "long").add("frequent_log", "double").add("class_log", "double")
    return with_text_columns(docs, compute, added.add("rare", ArrayType(BinaryType()))).drop("text")


class _Classes(dict):
    """Classes of the tokens met in one slice of texts."""

    def __init__(self, lexicon: Lexicon):
        self.class_of = lexicon.class_of

    def __missing__(self, token: bytes) -> int:
        self[token] = found = self.class_of(token)
        return found


class _Logs(dict):
    """Log10 of the smoothed counts of the tokens met; NaN outside the lexicon."""

    def __init__(self, counts: dict[bytes, int]):
        self.counts = counts

    def __missing__(self, token: bytes) -> float:
        n = self.counts.get(token)
        self[token] = found = float("nan") if n is None else log10(n + SMOOTHING)
        return found


@dataclass
class HiddenMarkovModel:
    """Start, transition and emission probabilities of the latent states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # class by state

    @staticmethod
    def initial(n_classes: int, states: int = STATES, seed: int = 7) -> HiddenMarkovModel:
        """Lasting states with unlike emissions; equal ones would never part."""
        emit = np.random.default_rng(seed).exponential(1.0, (n_classes, states)) + 0.05
        return HiddenMarkovModel(np.full(states, 1 / states), 0.8 * np.eye(states) + 0.2 / states, emit / emit.sum(0))

    def expected(self, texts: list[np.ndarray], size: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions in whole ``texts``, whatever the ``size`` of the windows they are worked on in."""
        windows, lengths, place = _windows(texts, size)
        before, after = self._joints(windows, lengths, place)
        starts, moves, emissions = np.zeros_like(self.start), np.zeros_like(self.move), np.zeros_like(self.emit)
        for i in range(0, len(windows), 4096):
            part = slice(i, i + 4096)
            for total, found in zip((starts, moves, emissions), self._within(windows[part], lengths[part], place[part] == 0, before[part], after[part]), strict=True):
                total += found
        return starts, moves, emissions

    def _joints(self, windows: np.ndarray, lengths: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the text before each window says about the state there, and what the text after it says about its last state.

        The moves and emissions after a window's first token are multiplied up for
        all windows at once; only these products are passed on from window to window.
        """
        before, after = np.zeros((len(windows), len(self.start))), np.ones((len(windows), len(self.start)))
        joined = np.flatnonzero(place)
        if not len(joined):
            return before, after
        several = np.union1d(joined, joined - 1)
        products = np.empty((len(windows), *self.move.shape))
        several, states = several[np.argsort(-lengths[several], kind="stable")], len(self.start)
        for i in range(0, len(several), 4096):
            at = several[i : i + 4096]
            product = np.tile(np.eye(states), (len(at), 1, 1))
            for t in range(1, windows.shape[1]):
                n = int(np.searchsorted(-lengths[at], -t))  # windows longer than t, the first ones
                further = (product[:n].reshape(-1, states) @ self.move).reshape(n, states, states)
                further *= self.emit[windows[at[:n], t]][:, None]
                if t % 8 == 0:  # often enough to stay within the range of numbers
                    further /= further.sum((1, 2), keepdims=True)
                product[:n] = further
            products[at] = product / product.sum((1, 2), keepdims=True)
        order = joined[np.argsort(place[joined], kind="stable")]
        rounds = np.split(order, np.flatnonzero(np.diff(place[order])) + 1)
        first = self.emit[windows[:, 0]]
        for at in rounds:
            last = at - 1
            reach = np.where((place[last] == 0)[:, None], self.start, before[last] @ self.move) * first[last]
            found = (reach[:, None] @ products[last])[:, 0]
            before[at] = found / found.sum(1, keepdims=True)
        for at in reversed(rounds):
            found = (first[at] * (products[at] @ after[at][..., None])[..., 0]) @ self.move.T
            after[at - 1] = found / found.sum(1, keepdims=True)
        return before, after

    def _within(self, windows: np.ndarray, lengths: np.ndarray, opening: np.ndarray, before: np.ndarray, after: np.ndarray):
        """Expected starts, moves and emissions in ``windows``, of which the first ``lengths`` classes count."""
        n, size = windows.shape
        real = np.arange(size) < lengths[:, None]
        seen = np.where(real[..., None], self.emit[windows], 1.0)
        ahead, scales = np.empty((size, n, len(self.start))), np.empty((size, n, 1))
        for t in range(size):
            reach = np.where(opening[:, None], self.start, before @ self.move) if t == 0 else ahead[t - 1] @ self.move
            here = seen[:, t] * reach
            scales[t] = here.sum(1, keepdims=True)
            ahead[t] = here / scales[t]
        moves, emissions = np.zeros_like(self.move), np.zeros_like(self.emit)
        behind = after / (ahead[-1] * after).sum(1, keepdims=True)
        for t in range(size - 1, -1, -1):
            state = ahead[t] * behind * real[:, t, None]
            for k in range(state.shape[1]):
                emissions[:, k] += np.bincount(windows[:, t], state[:, k], len(self.emit))
            later = seen[:, t] * behind / scales[t]
            if t:
                moves += self.move * ((ahead[t - 1] * real[:, t, None]).T @ later)
                behind = later @ self.move.T
            else:
                moves += self.move * (before.T @ later)  # nothing comes before an opening window
        return state[opening].sum(0), moves, emissions

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log of each class sequence's probability; the texts advance together, longest first."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order]) if order else np.zeros(0, int)
        offsets, logs = np.cumsum(lengths) - lengths, np.zeros(len(order))
        state = None
        for t in range(lengths.max(initial=0)):
            active = int(np.searchsorted(-lengths, -t))  # texts longer than t
            reach = self.start if t == 0 else state[:active] @ self.move
            state = self.emit[flat[offsets[:active] + t]] * reach
            scale = state.sum(1)
            logs[:active] += np.log(scale)
            state /= scale[:, None]
        result = np.empty(len(order))
        result[order] = logs
        return result


def _windows(texts: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' windows of ``size`` classes, how many of them count, and each window's place in its text."""
    parts = [(text[i : i + size], i // size) for text in texts for i in range(0, len(text), size)]
    lengths = np.array([len(part) for part, _ in parts])
    table = np.zeros((len(parts), size), np.int64)
    table[np.arange(size) < lengths[:, None]] = np.concatenate([part for part, _ in parts])
    return table, lengths, np.array([place for _, place in parts])


def train_model(sequences: DataFrame, n_classes: int, rounds: int = ROUNDS, states: int = STATES) -> HiddenMarkovModel:
    """Baum-Welch over the packed ``classes`` of every row; each round adds up one table of counts per task.

    Counts are smoothed by 0.01, so a model without training rows is defined too.
    """
    model = HiddenMarkovModel.initial(n_classes, states)
    for _ in range(rounds):
        shared = sequences.sparkSession.sparkContext.broadcast(model)

        def expect(batches, shared=shared):
            total = np.zeros((1 + states + n_classes, states))
            for batch in batches:
                rows = batch.column(0).to_pylist()
                for i in range(0, len(rows), 256):
                    total += np.vstack(shared.value.expected([np.frombuffer(row, np.uint16) for row in rows[i : i + 256]]))
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["cell", "mass"])

        cells = sequences.select("classes").mapInArrow(expect, "cell int, mass double").groupBy("cell").agg(F.sum("mass").alias("mass")).toPandas()
        total = np.full((1 + states + n_classes) * states, 0.01)
        total[cells["cell"]] += cells["mass"]
        total = total.reshape(-1, states)
        starts, moves, emissions = total[0], total[1 : 1 + states], total[1 + states :]
        model = HiddenMarkovModel(starts / starts.sum(), moves / moves.sum(1, keepdims=True), emissions / emissions.sum(0))
    return model


def score_texts(docs: DataFrame, in_training: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The rows for which ``in_training`` holds are learned from.  ``base_score`` is
    the text's log10 probability under smoothed unigram counts, ``score`` that
    under the hidden Markov model.  A null or empty text consists of the closing
    token only.  Repeated rows are scored each.
    """
    docs = docs.select("doc_id", "text", F.coalesce(in_training, F.lit(False)).alias("trained"))
    counts = spooled(token_counts(docs.where("trained")))
    totals = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    lexicon = Lexicon.of(counts)
    read = spooled(tokenised(docs, lexicon).withColumn("row", F.monotonically_increasing_id()))
    model = train_model(read.where("trained"), len(lexicon.class_logs))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def likelihood(batches):
        for batch in batches:
            at = batch.schema.get_field_index("classes")
            rows = [np.frombuffer(row, np.uint16) for row in batch.column(at).to_pylist()]
            logs = shared.value.log_likelihoods(rows) / log(10)
            added = [pa.array(map(len, rows), pa.int64()), pa.array(logs, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.remove_column(at).columns, *added], names=[*batch.remove_column(at).schema.names, "n_tokens", "state_log"])

    narrow = read.select("row", "doc_id", "n_frequent", "frequent_log", "class_log", "classes")
    kept = StructType([field for field in narrow.schema.fields if field.name != "classes"])
    scored = narrow.mapInArrow(likelihood, kept.add("n_tokens", "long").add("state_log", "double"))
    rare = read.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
    unit = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    found = rare.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(unit).alias("rare_log"))
    total = log10((totals.n or 0) + SMOOTHING * (totals.v + 1))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(totals.n or 0).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + rare_log - F.col("n_tokens") * total).alias("base_score"),
        (F.col("state_log") + F.col("class_log") + rare_log).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a tenth of the documents is held out of the training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = id_hash(F.col("doc_id")) % 10 == 0
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
