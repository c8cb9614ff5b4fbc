"""Shared helpers: words of a text, per-text Arrow functions, tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downledger.session import checkpoint_root

#: Texts handled at once inside a task; bounds the Python objects alive together.
TEXTS_AT_ONCE = 512


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, as UTF-8 bytes; a null text has none."""
    return text.encode().lower().split() if text else []


def with_text_columns(docs: DataFrame, compute: Callable[[list], Sequence[pa.Array]], added: StructType) -> DataFrame:
    """``docs`` plus the columns ``added``, which ``compute`` derives from a list of texts.

    Existing columns named like an added one are replaced.  The work stays in
    the scan's partitions: nothing is shuffled.
    """
    names = added.fieldNames()
    kept = docs.drop(*names)

    def run(batches):
        for batch in batches:
            for part in _slices(batch):
                columns = compute(_texts(part))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))


def keep_texts(docs: DataFrame, keep: Callable[[list], Sequence[bool]]) -> DataFrame:
    """The rows of ``docs`` whose text ``keep`` accepts, with all their columns."""

    def run(batches):
        for batch in batches:
            for part in _slices(batch):
                yield part.filter(pa.array(keep(_texts(part)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _slices(batch: pa.RecordBatch):
    return (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, batch.num_rows, TEXTS_AT_ONCE))


def _texts(batch: pa.RecordBatch) -> list:
    return batch.column(batch.schema.get_field_index("text")).to_pylist()


def spooled(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on the executor that
    did it.  The files stay until the checkpoint folder is cleared.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/spooled/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_hash(doc_id: Column) -> Column:
    """CRC-32 of the id written as text: a fixed way to hold documents out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")))
