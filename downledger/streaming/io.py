"""Stream sources, sink locations and per-batch idempotent table updates."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downledger.session import checkpoint_root
from downledger.sources.tables import SCHEMAS, table_path
from downledger.sources.versions import current, publish


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Raw table ``name`` of ``data_dir`` as a file stream with its declared schema.

    The table may be one Parquet file or a folder of them.  The path is given
    as a glob that matches exactly the table's own name (the file stream source
    needs a folder or a pattern, not a bare file).
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", data_dir)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def stream_id(name: str, data_dir: str) -> str:
    """A stable name for a stream over one source folder."""
    folder = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(folder.encode()).hexdigest()[:10]
    return f"{name}_{digest}"


def stream_paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """``(checkpoint folder, output folder)`` of a stream, both under the shared folder."""
    sid = stream_id(name, data_dir)
    root = checkpoint_root(spark)
    return os.path.join(root, "streams", sid, "checkpoint"), os.path.join(root, "streams", sid, "output")


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """Batch view of a stream's output folder (empty when nothing was written)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class MergedTable:
    """A table that grows by the rows of each batch and is read merged.

    Every batch stores its own rows under its id, so a batch that is repeated after a
    stop writes the same rows again and nothing stored earlier is touched.  ``merge``
    turns rows of several batches into the table's rows and must give the same result
    when its own output is merged again.  ``compact`` publishes the merged rows, so
    that later readers take up only the batches since then.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.merge = spark, merge
        self.batches, self.merged = f"{folder}/batches", f"{folder}/merged"
        self.schema = T.StructType([*T.StructType.fromDDL(schema).fields, T.StructField("batch_id", T.LongType())])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch."""
        rows.write.mode("overwrite").parquet(f"{self.batches}/batch_id={batch_id}")

    def batch(self, batch_id: int) -> DataFrame:
        """The stored rows of one batch."""
        return self.spark.read.schema(self.schema).parquet(f"{self.batches}/batch_id={batch_id}").drop("batch_id")

    def _stored(self) -> tuple[DataFrame, DataFrame]:
        """The last merged rows, and the rows of the batches since."""
        merged = current(self.spark, self.merged, self.schema)
        last = merged.agg(F.max("batch_id")).first()[0]
        return merged, read_output(self.spark, self.batches, self.schema).where(F.col("batch_id") > (-1 if last is None else last))

    def rows(self) -> DataFrame:
        """The table as it stands."""
        merged, later = self._stored()
        return self.merge(merged.unionByName(later).drop("batch_id"))

    def compact(self) -> DataFrame:
        """Publish the merged rows of all batches so far, none of which may still be repeated; returns them."""
        merged, later = self._stored()
        last = later.agg(F.max("batch_id")).first()[0]
        if last is not None:
            publish(self.merge(merged.unionByName(later).drop("batch_id")).withColumn("batch_id", F.lit(last).cast("long")), self.merged)
        return current(self.spark, self.merged, self.schema).drop("batch_id")


def terminal_bucket(col: str = "terminal_id", buckets: int = 64):
    return F.pmod(F.hash(F.col(col)), F.lit(buckets)).cast("int")
