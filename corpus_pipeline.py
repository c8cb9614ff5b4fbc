"""Cleaning pipeline for a text collection: from raw documents to token ids.

Each stage takes the documents that the one before it kept and returns those it
keeps itself, with their columns; the last one adds the encoded text.  Stages are
written as Parquet in between, so each starts from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downledger.llm import decontamination, piece_codec, secret_scan, simhash_dedup, toxicity
from downledger.llm.texts import spooled


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier chain finds toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash_dedup.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the secrets in the texts; every document stays."""
    return secret_scan.mask_secrets(docs, *secret_scan.fit_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the packed token ids of each text and the text they decode to."""
    return piece_codec.encode_texts(docs, piece_codec.default_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("secret scan", mask_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = spooled(stage(spark, docs, data_dir))
    return docs
