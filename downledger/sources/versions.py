"""Tables kept as published versions.

Each run writes its rows into a folder of its own and publishes that folder with one
small marker file once all rows are written.  The latest marker names the table's
rows, so a stop at any point leaves either the old or the new version, and results
read from an earlier version stay readable.  Nothing is ever deleted here: ``versions``
lists what can be removed when no job reads it any more.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARKERS = "_published"


def _path(spark: SparkSession, text: str):
    """``text`` as a path and the file system that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(text)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def versions(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all published versions below ``folder``, the current one last."""
    markers, files = _path(spark, f"{folder}/{_MARKERS}")
    if not files.exists(markers):
        return []
    return [f"{folder}/{name}" for name in sorted(status.getPath().getName() for status in files.listStatus(markers))]


def parts(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders below ``folder``, in order, when each holds versions of its own."""
    root, files = _path(spark, folder)
    return sorted(status.getPath().getName() for status in files.listStatus(root)) if files.exists(root) else []


def publish(df: DataFrame, folder: str) -> str:
    """Write ``df`` as the next version below ``folder`` and make it the current one; returns its path."""
    spark = df.sparkSession
    earlier = versions(spark, folder)
    number = int(earlier[-1].rsplit("/", 1)[1].split("-")[0]) + 1 if earlier else 1
    name = f"{number:08d}-{uuid4().hex[:12]}"
    df.write.parquet(f"{folder}/{name}")
    marker, files = _path(spark, f"{folder}/{_MARKERS}/{name}")
    files.create(marker).close()
    return f"{folder}/{name}"


def read_version(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """Rows of one version; no version has no rows."""
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def current(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of the current version below ``folder``; none before the first one."""
    return read_version(spark, next(reversed(versions(spark, folder)), None), schema)
