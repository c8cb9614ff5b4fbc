"""Declared schemas of the raw tables and readers that apply them.

Tables are read with their declared schema, never inferred, so a file with a
drifting type fails at the scan instead of deep inside a job.  Readers return
lazy DataFrames: filters and column selections in the jobs reach the Parquet
scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATUS_READING = T.StructType(
    [
        T.StructField("terminal_id", T.LongType()),
        T.StructField("reading_ts", T.TimestampNTZType()),
        T.StructField("final_status", T.IntegerType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

POS_TERMINAL = T.StructType(
    [
        T.StructField("terminal_id", T.LongType()),
        T.StructField("serial", T.StringType()),
        T.StructField("network_address", T.StringType()),
        T.StructField("profile_id", T.LongType()),
    ]
)

TERMINAL_PROFILE = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("profile_name", T.StringType()),
    ]
)

ACQ_TRANSACTION = T.StructType(
    [
        T.StructField("tx_ts", T.TimestampNTZType()),
        T.StructField("terminal", T.StringType()),
        T.StructField("tx_type", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
    ]
)

CONTRACT_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("terminal_code", T.StringType()),
        T.StructField("marketer_id", T.LongType()),
        T.StructField("start_persian", T.StringType()),
        T.StructField("end_persian", T.StringType()),
    ]
)

CONTRACT_FILING = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("filed_at", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "status_reading": STATUS_READING,
    "pos_terminal": POS_TERMINAL,
    "terminal_profile": TERMINAL_PROFILE,
    "acq_transaction": ACQ_TRANSACTION,
    "contract_request": CONTRACT_REQUEST,
    "contract_filing": CONTRACT_FILING,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy handles on the six raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._memo: dict = {}

    def memo(self, key, build):
        """A derived DataFrame of these tables, built once per key for this handle.

        A key that cannot be hashed (parameters given as lists, for example) is
        simply not remembered.
        """
        try:
            hash(key)
        except TypeError:
            return build()
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @property
    def readings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "status_reading")

    @property
    def terminals(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "pos_terminal")

    @property
    def profiles(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "terminal_profile")

    @property
    def transactions(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "acq_transaction")

    @property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "contract_request")

    @property
    def filings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "contract_filing")
