"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint takes the majority of each bit over the 64-bit hashes of its
word shingles.  Texts whose fingerprints differ in few bits are linked, and the
linked groups are completed by connected components.

Links are found by the generalised pigeonhole principle: the 64 bits are divided
into parts, each with a threshold of its own; if the thresholds plus one add up
to the allowed distance plus one, any two fingerprints within that distance
agree in some part up to its threshold.  Correlated bits share a part, which
keeps the others selective, and the number of parts and their thresholds are
chosen by dynamic programming on candidate counts estimated from a sample.  The
plan affects the speed only: every candidate is verified on all bits, and no
link is missed under any plan.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downledger.llm.texts import ascii_words, spooled, with_text_columns
from downledger.operators.graph import linked_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_BITS = 64
#: Fingerprints looked at when a plan is chosen, and candidates that cost as much as sending one probe.
_SAMPLE, _PROBE_COST = 2000, 20


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Fingerprint of ``text`` as a signed 64-bit integer.

    Shingles are ``width`` neighbouring words, repeats included, or all words
    of a shorter text; a text without words has the fingerprint zero.
    """
    words = ascii_words(text)
    if not words:
        return 0
    joined, starts = b" ".join(words), [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    width = min(width, len(words))
    spans = list(zip(starts, starts[width:], strict=False))
    set_bits, digest = np.zeros(_BITS, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(spans), 65536):
        hashes = np.array([digest(joined[a : b - 1], 42) for a, b in spans[i : i + 65536]], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` plus the ``fingerprint`` of each text, a signed 64-bit integer."""
    return with_text_columns(
        docs, lambda texts: [pa.array([fingerprint(text, width) for text in texts], pa.int64())], StructType().add("fingerprint", "long")
    )


def probe_plan(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, int]]:
    """``(bit mask, threshold)`` of the parts to probe, cheapest by estimate for ``total`` fingerprints."""
    bits = np.unpackbits(sample.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    spread = bits - bits.mean(0) if len(bits) else np.zeros((1, _BITS))
    norm = np.sqrt((spread**2).sum(0)) + 1e-9
    related = np.abs(spread.T @ spread / np.outer(norm, norm))
    pairs = (sample[:, None] ^ sample[None, :])[np.triu_indices(len(sample), 1)]
    best: tuple[float, list] = (float("inf"), [])
    for n_parts in range(1, distance + 2):
        masks, costs = [], []
        for bits_of_part in _parts(related, n_parts):
            mask = sum(1 << bit for bit in bits_of_part)
            masks.append(mask)
            near, width = np.bitwise_count(pairs & _signed(mask)), len(bits_of_part)
            cost, probes = [0.0], 0
            for threshold in range(distance + 1):
                probes += comb(width, threshold)
                chance = max((near <= threshold).mean() if len(near) else 0.0, probes / 2.0**width)
                cost.append(total * probes * _PROBE_COST + chance * total**2 / 2)
            costs.append(cost)
        # plans[k]: cheapest way for the parts so far to share k units of "threshold plus one"
        plans: list[tuple[float, list]] = [(0.0, [])] + [(float("inf"), [])] * (distance + 1)
        for cost in costs:
            plans = [min((plans[k - used][0] + cost[used], plans[k - used][1] + [used]) for used in range(k + 1)) for k in range(distance + 2)]
        if plans[-1][0] < best[0]:
            best = plans[-1][0], [(mask, used - 1) for mask, used in zip(masks, plans[-1][1], strict=True) if used]
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << _BITS) if value >> (_BITS - 1) else value


def _parts(related: np.ndarray, n_parts: int) -> list[list[int]]:
    """Divide the bits evenly; each part starts at the first free bit and takes those most correlated with it."""
    free, parts = list(range(_BITS)), []
    for left in range(n_parts, 0, -1):
        chosen = sorted(free, key=lambda bit: -related[free[0], bit])[: -(-len(free) // left)]
        parts.append(chosen)
        free = [bit for bit in free if bit not in chosen]
    return parts


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints in ``prints`` that differ in at most ``distance`` bits.

    ``prints`` has one row per fingerprint.  A pair may come more than once.
    """
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(_SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64)
    plan = probe_plan(sample, prints.count(), distance)
    own = [(part, _signed(mask), 0) for part, (mask, _) in enumerate(plan)]
    near = [
        (part, _signed(mask), _signed(sum(1 << bit for bit in flips)))
        for part, (mask, threshold) in enumerate(plan)
        for n in range(threshold + 1)
        for flips in combinations([bit for bit in range(_BITS) if mask >> bit & 1], n)
    ]

    def keyed(name: str, probes: list) -> DataFrame:
        table = F.from_json(F.lit(str([{"part": p, "mask": m, "flip": f} for p, m, f in probes]).replace("'", '"')), "array<struct<part:int,mask:long,flip:long>>")
        probe = prints.select(F.col("fingerprint").alias(name), F.explode(table).alias("p"))
        return probe.select(name, "p.part", F.col(name).bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("key"))

    met = keyed("a", near).join(keyed("b", own), ["part", "key"])
    return met.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")


def _linked(docs: DataFrame, width: int, distance: int) -> DataFrame:
    """``docs`` without ``text``, plus ``fingerprint``, ``component`` (one value per group) and ``component_id`` (its smallest id)."""
    prints = spooled(fingerprints(docs, width).drop("text"))
    heads = spooled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("head")))
    components = linked_components(near_links(heads.select("fingerprint"), distance))
    rooted = heads.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("component").agg(F.min("head").alias("component_id"))
    return prints.join(rooted.join(smallest, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits.  Equal texts collapse to one fingerprint before
    any comparison, so a text with very many copies costs one probe.  Null and
    empty texts share the fingerprint zero and are linked like any other.
    """
    return _linked(docs.select("doc_id", "text"), width, distance).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, one with the smallest id, with all its columns.

    Rows are told apart by id and text, so different texts that share an id are
    each judged in their own group.  Rows without an id stay.
    """
    row = ["doc_id", "_text_hash"]
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    linked = _linked(hashed.select(*row, "text"), width, distance)
    kept = hashed.join(linked.where("doc_id != component_id").select(row).distinct(), row, "left_anti")
    heads = linked.where("doc_id = component_id")
    several = heads.groupBy("component").agg(F.min("doc_id").alias("doc_id"), F.min("_text_hash").alias("_text_hash"), F.count("*").alias("n")).where("n > 1")
    if several.isEmpty():
        return kept.select(docs.columns)
    rivals = heads.join(several.select("component"), "component", "left_semi").select(row).distinct()
    chosen = kept.join(several.select(row), row, "left_semi").dropDuplicates(row)
    return kept.join(rivals, row, "left_anti").select(docs.columns).union(chosen.select(docs.columns))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
