"""Builders of small input tables for tests."""

import datetime as dt

from downledger.sources.tables import ACQ_TRANSACTION, CONTRACT_REQUEST, POS_TERMINAL, STATUS_READING, TERMINAL_PROFILE

H = dt.datetime(2021, 3, 21)


def at(hours: float, base: dt.datetime = H) -> dt.datetime:
    return base + dt.timedelta(hours=hours)


def readings(spark, rows):
    """rows: (terminal_id, reading_ts, final_status[, logged_at])."""
    full = [(r[0], r[1], r[2], r[3] if len(r) > 3 else r[1]) for r in rows]
    return spark.createDataFrame(full, STATUS_READING)


def terminals(spark, rows):
    return spark.createDataFrame(rows, POS_TERMINAL)


def profiles(spark, rows=((1, "Desk"),)):
    return spark.createDataFrame(list(rows), TERMINAL_PROFILE)


def transactions(spark, rows):
    return spark.createDataFrame(rows, ACQ_TRANSACTION)


def requests(spark, rows):
    return spark.createDataFrame(rows, CONTRACT_REQUEST)


def write_folder(tables: dict) -> str:
    """Write small DataFrames as ``<name>.parquet`` into a fresh folder; returns it."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="downledger-tables-")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
