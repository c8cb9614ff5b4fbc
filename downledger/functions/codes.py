"""Key and status normalisation shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def terminal_code(text: Column, width: int = 5) -> Column:
    """Last ``width`` characters of a serial or terminal number, exactly as stored.

    Texts shorter than ``width`` (and NULL) have no code: Spark's negative
    ``substring`` would otherwise return the whole short text.
    """
    return F.when(F.length(text) >= width, F.substring(text, -width, width))


def collapse_status(status: Column, down_above: int = 90, down_code: int = 98) -> Column:
    """Map every status above ``down_above`` to ``down_code``; others and NULL pass."""
    return F.when(status > down_above, F.lit(down_code)).otherwise(status).cast("int")


def normalised_tx_type(tx_type: Column) -> Column:
    """Transaction type trimmed of surrounding spaces and upper-cased."""
    return F.upper(F.trim(tx_type))


def numeric_code(code: Column) -> Column:
    """A terminal code as a number; a code that is not all digits fails the job."""
    return F.when(code.rlike(r"^[0-9]+\z"), code.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("terminal code is not numeric: "), F.coalesce(code, F.lit("NULL"))))
    ).cast("bigint")
