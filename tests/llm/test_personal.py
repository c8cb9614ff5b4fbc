"""Personal data: strict patterns against plain regular expressions, the model against labels.

All names, addresses and numbers are made up for the tests.
"""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from texts_for_tests import ODD_TEXTS, documents, nothing

from downledger.llm import personal_data as personal

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def counts(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == 1:
        return all(int(part) <= 255 for part in value.split("."))
    if kind == 2:
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 8 <= len(digits) <= 15


PARTS = ["@", ".", "a", "b-c", "%", "+", "1", "255", "256", "007", "4539578763621486", "45 39 57 87", "63621486", " ", "-", "(", ")", "é", "+1 (555) 555-0199", "x@y.z", "٣"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_strict_spans_equal_plain_patterns(text):
    expected = [(k, *m.span()) for k, pattern in enumerate(PLAIN) for m in re.finditer(pattern, text) if counts(k, m.group())]
    assert list(personal.strict_spans(text)) == expected


def test_long_texts_take_linear_time():
    for part in ("1", "1.", "a", "a@", "+", "1 ", "(", "Anna "):
        text = part * 200_000
        assert len(personal._free(list(personal.loose_spans(text)), list(personal.strict_spans(text)))) <= len(text)


def test_model_recovers_reliabilities():
    pick = np.random.default_rng(3)
    truth = pick.random(4000) < 0.4
    accuracy = [0.95, 0.8, 0.7, 0.6, 0.9]
    said = np.array([np.where(pick.random(4000) < a, truth, ~truth) * 2 - 1 for a in accuracy]).T
    said[pick.random(said.shape) < 0.2] = 0
    model = personal.SpanModel.fit(said, np.stack([np.full(4000, 5), np.where(truth, 8, 9)], 1), np.ones(4000))
    assert np.allclose(model.yes_if_personal, accuracy, atol=0.05) and np.allclose(1 - model.yes_if_not, accuracy, atol=0.05)
    assert model.weights[5] + model.weights[8] > 0 > model.weights[5] + model.weights[9]


def made_up_texts(seed, n=300):
    pick = random.Random(seed)
    texts, truth = [], []
    for _ in range(n):
        digits = "".join(pick.choices("0123456789", k=10))
        good = [f"please call ({digits[:3]}) {digits[3:6]}-{digits[6:]} today", f"mail to anna{digits[:3]} [at] example [dot] org now", f"write to Dr. Anna Brown{'' if pick.random() < 0.5 else ','} soon"]
        strict = [f"reach me at user{digits[:2]}@example.com or +1 555 {digits[:3]}-{digits[3:7]}", f"from 10.{int(digits[:2])}.7.9 here"]
        other = [f"see item {digits}77 of the order", f"build {digits[:9]} of the release", f"section 4.{digits[:2]} and page {digits[:3]}", "the old house near the river"]
        personal_text = pick.random() < 0.5
        texts.append(pick.choice(good if personal_text else other) + " " + pick.choice(["and more", pick.choice(strict)]))
        truth.append(personal_text)
    return texts, truth


def test_candidates_on_new_texts(spark):
    train, _ = made_up_texts(1)
    new, truth = made_up_texts(2)
    rows = personal.find_personal_data(documents(spark, train + new, extra=False)).collect()
    found = {r.doc_id: any(s.kind >= personal.STRICT for s in r.personal) for r in rows}
    right = sum(found[len(train) + i] == t for i, t in enumerate(truth))
    assert right >= 0.95 * len(new)


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS).selectExpr("*", "'own' as personal", "1 as _spans")
    found = personal.find_personal_data(docs)
    assert [c for c in found.columns if c != "personal"] == ["doc_id", "lang", "source", "score"]
    assert [r.personal for r in found.collect()] == [[]] * (len(ODD_TEXTS) + 1)
    assert personal.find_personal_data(nothing(spark)).count() == 0


def test_personal_data_is_counted_per_pattern(spark, tmp_path):
    texts = ["a@b.example c@d.example 192.0.2.1", "4539578763621486 or +1 (555) 555-0199", None]
    documents(spark, texts, extra=False).write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.n_email, row.n_ip, row.n_card, row.n_phone) for row in rows] == [(2, 1, 0, 0), (0, 0, 1, 1), (0, 0, 0, 0)]
