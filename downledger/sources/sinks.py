"""Table sinks of the monthly close.

Staging tables are replaced whole on every run, by a new version of their own (see
``versions``), so rows returned by an earlier run stay readable; the monthly fact and penalty
tables are partitioned by ``month_key`` (``100 * year + month``) and a run
replaces only its own months.  A month whose new result is empty, or that is
purged, is overwritten with no rows.  All files are written and replaced by
Spark under the session's warehouse.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downledger.sources.versions import publish, read_version


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of table ``name`` under the session's warehouse.

    Tables are registered with an explicit location so that a new session (whose
    catalog may be in memory) finds the rows of earlier runs again.  On a cluster
    all machines must share the warehouse, whatever it is called.
    """
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/" + name.replace(".", "/")


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` (an empty result leaves it empty).

    The rows become the table's next version, to which the catalog is pointed once
    they are all written.  Returns the rows of this version, whatever later runs write.
    """
    spark = df.sparkSession
    path = publish(df, table_location(spark, name))
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {_q(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:  # tables have explicit locations, so dropping one leaves its files
        spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    return read_version(spark, path, df.schema)


def ensure_partitioned_table(spark: SparkSession, name: str, schema_ddl: str, partition_col: str) -> None:
    if spark.catalog.tableExists(name):
        return
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_q(name)} ({schema_ddl}) USING parquet "
        f"PARTITIONED BY ({partition_col}) LOCATION '{table_location(spark, name)}'"
    )
    try:
        spark.sql(f"ALTER TABLE {_q(name)} RECOVER PARTITIONS")
    except Exception as err:  # a first run: the folder does not exist yet
        if "does not exist" not in str(err) and "PATH_NOT_FOUND" not in str(err):
            raise


def _partitions(spark: SparkSession, name: str, partition_col: str) -> set[int]:
    """Partition values registered in the catalog (metadata only, no data is read)."""
    rows = spark.sql(f"SHOW PARTITIONS {_q(name)}").collect()
    out = set()
    for r in rows:
        for part in r[0].split("/"):
            k, _, v = part.partition("=")
            if k == partition_col and v not in ("", "__HIVE_DEFAULT_PARTITION__"):
                out.add(int(v))
    return out


def _clear_partitions(spark: SparkSession, name: str, partition_col: str, values: Iterable[int]) -> None:
    """Empty the listed partitions.

    Each is overwritten with no rows in its own folder, so another session that
    writes other partitions of the table at the same time is not disturbed.
    """
    data = [f for f in spark.table(name).schema.fields if f.name != partition_col]
    empty = spark.createDataFrame([], T.StructType(data)).coalesce(1)
    for v in values:
        empty.write.mode("overwrite").parquet(f"{table_location(spark, name)}/{partition_col}={int(v)}")
    spark.catalog.refreshTable(name)


@contextmanager
def _only_written_partitions(spark: SparkSession):
    """Let inserts overwrite only the partitions they have rows for.

    ``insertInto`` follows the session's setting and ignores the writer's option.
    """
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def replace_partitions(
    df: DataFrame, name: str, partition_col: str, values: Iterable[int], schema_ddl: str
) -> None:
    """Replace partitions ``values`` of table ``name`` with the matching rows of ``df``.

    ``df`` holds the table's columns, ``partition_col`` included.  A listed
    partition with no new rows ends up empty; other partitions are untouched.
    """
    spark = df.sparkSession
    values = {int(v) for v in values}
    write_partitions(df.where(F.col(partition_col).isin(list(values))), name, partition_col, schema_ddl)
    filled = {row[0] for row in df.select(partition_col).distinct().collect()}
    _clear_partitions(spark, name, partition_col, sorted((values - filled) & _partitions(spark, name, partition_col)))


def write_partitions(df: DataFrame, name: str, partition_col: str, schema_ddl: str) -> None:
    """Overwrite exactly the partitions that ``df`` has rows for, in one job."""
    spark = df.sparkSession
    ensure_partitioned_table(spark, name, schema_ddl, partition_col)
    with _only_written_partitions(spark):
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)


def delete_partitions(spark: SparkSession, name: str, partition_col: str, values: Iterable[int]) -> DataFrame:
    """Remove every row of the listed partitions; repeating it changes nothing."""
    existing = _partitions(spark, name, partition_col)
    _clear_partitions(spark, name, partition_col, [int(v) for v in values if int(v) in existing])
    return spark.table(name)
