"""Piece codec, language identification, language-model scores and toxicity."""

import math
import random
from array import array
from collections import Counter
from itertools import product

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from texts_for_tests import ODD_TEXTS, documents, nothing

from downledger.llm import language_id, lm_scoring, piece_codec, toxicity

MODEL = piece_codec.default_model()
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
with open(MODEL, "rb") as model_file:
    CODEC = piece_codec.PieceCodec(model_file.read())


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("ab  ▁\n=-1e", max_size=60), st.lists(st.sampled_from(sorted(CODEC.ids)), max_size=8).map("".join)))
def test_codec_equals_the_library(text):
    expected = LIBRARY.encode(text, add_bos=True, add_eos=True)
    assert array("I", CODEC.encode(text)).tolist() == expected
    assert CODEC.decode(array("I", expected).tobytes()) == LIBRARY.decode(expected)


def test_encoded_documents(spark):
    rows = piece_codec.encode_texts(documents(spark, ODD_TEXTS).withColumn("decoded", F.lit(1)), MODEL).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert all(r.decoded == (r.text or "") for r in rows)
    assert len(rows[0].token_ids) == 8


def test_forward_sums_all_segmentations():
    vocabulary = language_id.PieceVocabulary(["a", "b", "ab", "ba", "aba"])
    weights = np.array([[0.3, 0.1], [0.2, 0.2], [0.1, 0.3], [0.2, 0.1], [0.1, 0.2], [0.1, 0.1], [0, 0]])
    chances = {"a": 0.3, "b": 0.2, "ab": 0.1, "ba": 0.2, "aba": 0.1, "c": 0.1}
    for word in ("a", "abab", "abac", "ab" * 6):
        total = 0.0
        for cuts in product((0, 1), repeat=len(word) - 1):
            parts = "".join(c + " " * cut for c, cut in zip(word, (*cuts, 0), strict=True)).split()
            total += math.prod(chances.get(part, 0.0) for part in parts)
        _, logs = language_id.forward(vocabulary.lattice([word]), weights)
        assert logs[0, 0] == pytest.approx(math.log(total))
    _, long = language_id.forward(vocabulary.lattice(["ab" * 3000]), weights)
    assert np.isfinite(long).all()


def test_held_out_languages(spark):
    words = {"en": "the house was built near this river and they went home", "de": "das haus wurde am fluss gebaut und sie gingen nach hause", "fr": "la maison fut construite pres du fleuve et ils rentrent"}
    pick = random.Random(1)
    rows = [(lang, " ".join(pick.choices(text.split(), k=12))) for lang, text in words.items() for _ in range(30)]
    labelled = spark.createDataFrame([*rows, (None, "x"), ("en", None), ("en", "")], "lang string, text string")
    model = language_id.fit_languages(labelled, language_id.vocabulary_pieces(MODEL))
    assert model.languages == ["de", "en", "fr"]
    texts = [" ".join(pick.choices(words[lang].split(), k=12)) for lang in model.languages]
    named = language_id.identify_languages(documents(spark, [*texts, "12 34", *ODD_TEXTS]), model).collect()
    assert [r.lang_pred for r in named[:4]] == ["de", "en", "fr", "und"]
    assert all(0 <= r.score <= 1 for r in named) and named[4].lang_pred == "und"
    copies = labelled.union(spark.createDataFrame([("en", "copied text")] * 200, "lang string, text string"))
    counts = {(r.lang, r.word): r.n for r in language_id.training_words(copies, 1000).collect()}
    assert counts["en", "copied"] == 1 and sum(n for (lang, _), n in counts.items() if lang == "de") == 12 * len({t for lang, t in rows if lang == "de"})
    assert {r.lang: r.n for r in language_id.training_words(copies, 2).groupBy("lang").agg(F.sum("n").alias("n")).collect()}["fr"] == 24
    none = language_id.fit_languages(labelled.where("false"), language_id.vocabulary_pieces(MODEL))
    assert {r.lang_pred for r in language_id.identify_languages(documents(spark, texts), none).collect()} == {"und"}


def test_languages_without_spaces_are_learned(spark):
    pick = random.Random(2)
    # made-up strings of characters, not real sentences
    letters = {"ja": "のはをにがでともかられ日本人大", "zh": "的是不了在有我他这中国人大们"}
    rows = [(lang, "".join(pick.choices(chars, k=200))) for lang, chars in letters.items() for _ in range(20)]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    words = language_id.training_words(labelled, 1000).collect()
    assert sum(len(r.word) * r.n for r in words) == 200 * len(rows) and sum(r.n for r in words if r.starts) == len(rows)
    model = language_id.fit_languages(labelled, language_id.vocabulary_pieces(MODEL))
    assert model.languages == ["ja", "zh"]
    assert model.score(["".join(pick.choices(letters[lang], k=150)) for lang in model.languages])[0] == ["ja", "zh"]


def test_expected_counts_cover_every_character_of_improbable_words():
    vocabulary = language_id.PieceVocabulary(["a", "b", "ab"])
    counts = language_id.expected_counts(vocabulary.lattice(["ab" * 32]), np.array([1e-9, 1e-9, 1e-16, 1e-9, 0]), np.array([3.0]))
    assert counts @ [1, 1, 2, 1, 0] == pytest.approx(3 * 64)


def test_forward_recursion_is_exact():
    model = lm_scoring.HiddenMarkovModel.initial(4, states=2, seed=3)
    texts = [np.array(t) for t in ([0, 1, 3], [2], [1, 1, 0, 2, 3])]
    for text, log in zip(texts, model.log_likelihoods(texts), strict=True):
        total = sum(
            model.start[path[0]] * math.prod(model.move[a, b] for a, b in zip(path, path[1:], strict=False)) * math.prod(model.emit[c, s] for c, s in zip(text, path, strict=True))
            for path in product((0, 1), repeat=len(text))
        )
        assert log == pytest.approx(math.log(total))


def test_base_scores_and_training(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["Red", "green", "blue"] if i % 2 else ["one", "two", f"n{i}"], k=30)) for i in range(80)]
    docs = documents(spark, [*texts, *ODD_TEXTS], extra=False)
    rows = {r.doc_id: r for r in lm_scoring.score_texts(docs, F.col("doc_id") >= 10).collect()}
    tokens = {i: (text or "").encode().lower().split() + [lm_scoring.END] for i, text in enumerate([*texts, *ODD_TEXTS])}
    counts = Counter(token for i, found in tokens.items() if i >= 10 for token in found)
    n, v = sum(counts.values()), len(counts)
    for i, found in tokens.items():
        expected = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in found)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(found), sum(t in counts for t in found), n)
        assert rows[i].base_score == pytest.approx(expected)
    # the two kinds of text alternate, so latent states predict held-out texts better than counts alone
    assert sum(rows[i].score for i in range(10)) > sum(rows[i].base_score for i in range(10))
    assert lm_scoring.score_texts(nothing(spark), F.lit(True)).count() == 0


def test_toxic_documents_are_found_in_unseen_texts(spark):
    # insults and clean sentences made up for this test
    pick = random.Random(4)
    plain = "the river runs along old fields where people walk every morning".split()

    def text(toxic):
        words = pick.choices(plain, k=20)
        return " ".join([*words, *pick.sample(["idiotic", "moron", "scumbag", "losers"], 2)] if toxic else words)

    labels = [(i, 1 if i % 3 else 0, int(i % 4 == 0)) for i in range(240)]
    docs = documents(spark, [text(toxic) for _, _, toxic in labels] + [text(1), text(0), *ODD_TEXTS], extra=False)
    table = spark.createDataFrame([*labels, (None, 1, 1), (240, None, None)], "doc_id long, quality int, toxic int").where("doc_id < 200 or doc_id is null")
    kept = toxicity.drop_toxic(docs, table)
    assert kept.columns == docs.columns
    expected = {i for i, _, toxic in labels if not toxic} | {241} | set(range(242, 242 + len(ODD_TEXTS)))
    assert {r.doc_id for r in kept.collect()} == expected
    assert toxicity.drop_toxic(docs, table.where("false")).count() == docs.count()


def test_expected_counts_equal_a_sum_over_all_paths():
    model = lm_scoring.HiddenMarkovModel.initial(4, states=2, seed=3)
    texts = [np.array(t) for t in ([0, 1, 3, 3, 2, 0, 1], [2], [1, 1, 0, 2], [3, 0])]
    starts, moves, emissions = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    for text in texts:
        paths = {
            path: model.start[path[0]] * math.prod(model.move[a, b] for a, b in zip(path, path[1:], strict=False)) * math.prod(model.emit[c, s] for c, s in zip(text, path, strict=True))
            for path in product((0, 1), repeat=len(text))
        }
        for path, chance in paths.items():
            share = chance / sum(paths.values())
            starts[path[0]] += share
            for a, b in zip(path, path[1:], strict=False):
                moves[a, b] += share
            for c, s in zip(text, path, strict=True):
                emissions[c, s] += share
    for size in (1, 2, 3, 64):
        for found, expected in zip(model.expected(texts, size), (starts, moves, emissions), strict=True):
            assert np.allclose(found, expected)
