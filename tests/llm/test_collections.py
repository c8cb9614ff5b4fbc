"""Shards and near-duplicate groups."""

import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from texts_for_tests import ODD_TEXTS, documents, nothing

from downledger.llm import sharding, simhash_dedup


def test_shards_are_even_and_slots_gapless(spark):
    pick = random.Random(1)
    texts = ["copied text " * 5] * 700 + ["é" * pick.randint(0, 90) for _ in range(1400)] + ODD_TEXTS[:5]
    placed = sharding.shard_by_size(documents(spark, texts), shards=6).toPandas()
    assert len(placed) == len(texts) + 1
    assert all(s == len((texts[i] or "").encode()) + 8 for i, s in zip(placed["doc_id"], placed["size"], strict=True))
    assert all(c == zlib.crc32((texts[i] or "").encode()) for i, c in zip(placed["doc_id"], placed["text_crc32"], strict=True))
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() < 400
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_shards_hold_whole_rows(spark):
    docs = documents(spark, ["copied text"] * 40 + ODD_TEXTS).withColumn("shard", F.lit("clash")).withColumn("key", F.col("doc_id") * 2)
    kept = ["doc_id", "text", "lang", "source", "score", "key"]
    placed = sharding.shard_by_size(docs, shards=3)
    assert placed.columns == [*kept, "size", "text_crc32", "shard", "slot"]
    assert Counter(placed.select(kept).collect()) == Counter(docs.select(kept).collect())


def test_few_or_no_rows(spark):
    assert sharding.shard_by_size(nothing(spark)).count() == 0
    one = sharding.shard_by_size(documents(spark, ["only"], extra=False)).collect()
    assert len(one) == 1 and 0 <= one[0].shard < 24 and one[0].slot == 0


def brute_force_groups(prints, distance):
    group = dict.fromkeys(prints)
    for start in sorted(prints):
        if group[start] is None:
            group[start], waiting = start, [start]
            while waiting:
                here = waiting.pop()
                for other in prints:
                    if group[other] is None and (prints[here] ^ prints[other]).bit_count() <= distance:
                        group[other] = start
                        waiting.append(other)
    return group


def test_groups_equal_brute_force(spark):
    pick = random.Random(6)
    base = [" ".join(f"w{pick.randint(0, 500)}" for _ in range(150)) for _ in range(12)]
    near = [" ".join(w if pick.random() > 0.01 else "changed" for w in text.split()) for text in base for _ in range(6)]
    texts = [*base, *near, base[0], *ODD_TEXTS]
    docs = documents(spark, texts).withColumn("fingerprint", F.lit("clash"))
    rows = simhash_dedup.near_duplicate_groups(docs).collect()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in rows}
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: r.component_id for r in rows} == brute_force_groups(prints, 4)
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows})
    assert simhash_dedup.drop_near_duplicates(nothing(spark)).count() == 0


def test_texts_that_share_an_id_are_judged_in_their_own_groups(spark):
    pick = random.Random(3)
    a, b, c, d = (" ".join(f"w{pick.randint(0, 500)}" for _ in range(50)) for _ in range(4))
    # id 2 is surplus with text a and heads the group of b; id 5 heads the groups of c and d, and one row comes twice
    rows = [(1, a), (2, a), (2, b), (3, b), (5, c), (5, d), (5, d), (6, c), (None, a)]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (2, b), (5, c), (5, d), (None, a)])


def test_every_plan_finds_all_links(spark):
    pick = random.Random(8)
    center = [pick.getrandbits(64) for _ in range(30)]
    values = {c ^ sum(1 << b for b in pick.sample(range(64), k)) for c in center for k in range(6)}
    signed = sorted(v - 2**64 if v >> 63 else v for v in values)
    expected = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % 2**64).bit_count() <= 4}
    found = simhash_dedup.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert {tuple(r) for r in found} == expected
    for total in (10, 10**6, 10**10):
        plan = simhash_dedup.probe_plan(np.array(signed), total, 4)
        assert sum(threshold + 1 for _, threshold in plan) == 5
