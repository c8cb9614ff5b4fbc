"""Shards of nearly equal size in bytes, by histogram sort.

Rows are ordered by a key of hexadecimal digits (a hash of the text, then one of
the id), so copies of a text lie beside each other.  The boundaries between the
shards are found without sorting: each round counts the exact bytes below
candidate boundaries, which are key prefixes, and looks closer only where a
boundary is still too far from its target.  When all are close enough, every
row's shard follows from its key, and the whole rows are exchanged once.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from downledger.llm.texts import spooled

SHARDS = 24
#: Allowed distance of a boundary from its target, as a share of one shard.
TOLERANCE = 0.005
#: Key digits added per round: 16 ** 3 candidate boundaries in each open interval.
_DIGITS = 3
#: Bytes of text numbered together within a shard, about.
_BYTES_PER_CELL = 64_000_000


def _hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def find_splitters(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """Key prefixes that divide ``keys`` (``key``, ``size``) into ``shards`` ranges of nearly equal size.

    A boundary stays within ``tolerance`` shards of its target, or is the
    nearest possible one where a single row is larger than that.  The driver
    receives at most ``16 ** 3`` sums per open boundary and round.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    splitters: dict[int, str] = {}
    waiting = {"": [(i, total * i / shards, 0) for i in range(1, shards)]} if total else {}
    while waiting:
        cell = F.coalesce(*[F.when(F.col("key").startswith(p), F.substring("key", 1, len(p) + _DIGITS)) for p in waiting])
        cells = (
            keys.groupBy(cell.alias("cell"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
            .where("cell is not null")
            .orderBy("cell")
            .collect()
        )
        closer: dict[str, list] = {}
        for prefix, targets in waiting.items():
            inside = [c for c in cells if c.cell.startswith(prefix)]
            for i, target, below in targets:
                for c in inside:
                    if below + c["size"] >= target:
                        break
                    below += c["size"]
                above = below + c["size"]
                if min(target - below, above - target) <= slack or c.low == c.high:
                    # the prefix itself starts the cell; "g" sorts after every digit and so ends it
                    splitters[i] = c.low if target - below <= above - target else c.high + "g"
                else:
                    closer.setdefault(commonprefix([c.low, c.high]), []).append((i, target, below))
        waiting = closer
    return [splitters.get(i, "g") for i in range(1, shards)]


def _size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(8)).cast("long")


def shard_by_size(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` dealt out to shards: all columns of every row plus ``size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus eight bytes for the id; a null text
    has no bytes and the checksum of an empty one.  ``slot`` numbers the rows of
    a shard from 0 without gaps.  Repeated rows get slots of their own.  Columns
    named like an added one are replaced.

    Whole rows are exchanged once and stored; sizes, checksums and slots are
    those of the stored rows.  Rows travel and are numbered in small cells of
    their key's hash, so neither a shard nor a text with very many copies has to
    pass through one task.
    """
    docs = docs.drop("size", "text_crc32", "shard", "slot")
    key = F.concat(_hex(F.xxhash64(F.coalesce("text", F.lit("")))), _hex(F.xxhash64("doc_id")))
    keys = spooled(docs.select(key.alias("key"), _size().alias("size")))
    splitters = find_splitters(keys, shards, tolerance)
    n_cells = max(64, (keys.agg(F.sum("size")).first()[0] or 0) // shards // _BYTES_PER_CELL)
    keyed = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    shard = sum((F.col("key") >= splitter).cast("int") for splitter in splitters) if splitters else F.lit(0)
    placed = keyed.select("row", "key", shard.alias("shard"), F.pmod(F.xxhash64("key"), F.lit(n_cells)).alias("cell"))
    place = F.row_number().over(W.partitionBy("shard", "cell").orderBy("key")) - 1
    dealt = spooled(placed.withColumn("place", place).drop("key"))
    before = W.partitionBy("shard").orderBy("cell").rowsBetween(W.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "cell").count().select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    slotted = dealt.join(F.broadcast(starts), ["shard", "cell"]).select("row.*", "shard", (F.col("start") + F.col("place")).alias("slot"))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return slotted.select(*docs.columns, _size().alias("size"), checksum.alias("text_crc32"), "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, shards being nearly equal in bytes."""
    placed = shard_by_size(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
