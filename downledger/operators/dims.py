"""Terminal register and profile joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downledger.functions.codes import terminal_code

# Largest dimension that is broadcast to every task; above it the join shuffles.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The size is checked with a bounded count (``limit(max_rows + 1)``), so the
    check itself stops early on a large table.  Larger tables are returned as they
    are and Spark shuffles them (or AQE broadcasts them at run time if they turn
    out small after filtering).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def terminal_directory(terminals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Terminals with a known profile, plus profile name and five-character code.

    Terminals with a NULL or unknown profile are left out (inner join).
    """
    return terminals.join(bounded_broadcast(profiles), on="profile_id", how="inner").select(
        "terminal_id",
        "serial",
        terminal_code(F.col("serial")).alias("terminal_code"),
        "network_address",
        "profile_id",
        "profile_name",
    )
