"""Sampling of terminal codes for quick estimates of the close.

The sampling unit is the five-character terminal code: outages, transactions and
contracts all meet on it, and the penalty is priced per code, month and
marketer, so a code is either wholly in a sample or wholly out of it.  A code is
in sample ``b`` of ``buckets`` when a salted 64-bit hash of the code falls in
bucket ``b``.  The rule needs no lookup table, gives every table the same
answer for the same code, and splits the codes into ``buckets`` disjoint
samples whose union is the whole population.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downledger.functions.codes import terminal_code
from downledger.operators.dims import bounded_broadcast
from downledger.sources.tables import Tables


def code_bucket(code: Column, buckets: int, salt: str) -> Column:
    """Bucket ``0..buckets-1`` of a terminal code (NULL codes get NULL)."""
    return F.when(code.isNotNull(), F.pmod(F.xxhash64(F.lit(salt), code), F.lit(buckets)))


def in_sample(code: Column, buckets: int, chosen: Sequence[int], salt: str) -> Column:
    """Whether a code falls in one of the ``chosen`` buckets (NULL codes never do)."""
    return F.coalesce(code_bucket(code, buckets, salt).isin([int(b) for b in chosen]), F.lit(False))


class SampledTables(Tables):
    """The raw tables restricted to the terminal codes of a sample.

    Transactions and contracts are filtered row by row on their code.  Readings
    carry only a terminal id, so they are semi-joined with the sampled register
    (broadcast when its size is checked to be small, shuffled otherwise); the
    filter runs before any per-terminal work, so the close only processes the
    sampled terminals.
    """

    def __init__(self, base: Tables, buckets: int, chosen: Sequence[int], salt: str):
        super().__init__(base.spark, base.data_dir)
        self.buckets, self.chosen, self.salt = buckets, list(chosen), salt

    def _keep(self, code: Column) -> Column:
        return in_sample(code, self.buckets, self.chosen, self.salt)

    @property
    def terminals(self) -> DataFrame:
        return super().terminals.where(self._keep(terminal_code(F.col("serial"))))

    @property
    def readings(self) -> DataFrame:
        ids = self.terminals.select("terminal_id").where(F.col("terminal_id").isNotNull())
        return super().readings.join(bounded_broadcast(ids), on="terminal_id", how="left_semi")

    @property
    def transactions(self) -> DataFrame:
        return super().transactions.where(self._keep(terminal_code(F.col("terminal"))))

    @property
    def requests(self) -> DataFrame:
        return super().requests.where(self._keep(F.col("terminal_code")))
