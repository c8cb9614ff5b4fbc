"""Run parameters of the monthly downtime close.

Every literal of the legacy monthly scripts is an argument here.  The defaults
are the values the monthly close has always used; a job takes a ``RunParams``
and never reads a clock or a prompt.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


def ts(text: str) -> dt.datetime:
    """Parse ``YYYY-MM-DD HH:MM:SS`` (time optional) into a naive datetime."""
    text = " ".join(text.split())
    if len(text) == 10:
        return dt.datetime.strptime(text, "%Y-%m-%d")
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# Tariff bands of the monthly penalty: (lower hours, upper hours, base, rate per
# hour above lower).  Hours up to the free allowance are not billed and hours
# above the last upper bound have no price.  The bases are stated, not derived:
# they do not continue the previous band (the price drops at 45, 81 and 136 h).
DEFAULT_TARIFF: tuple[tuple[int, int, int, int], ...] = (
    (24, 45, 0, 7000),
    (45, 81, 105000, 9000),
    (81, 136, 357000, 12000),
    (136, 744, 907000, 17000),
)


@dataclass(frozen=True)
class RunParams:
    """Parameters of one run.

    horizon:       outage detection starts here; each terminal is seeded with
                   its last state before it.
    as_of:         the run time; open states close here and open contracts one
                   second later.
    period_start:  first instant of the billed period (day 1 of the billed month).
    stage_from:    transactions before this instant are not staged.
    down_above:    statuses above this value mean "down" ...
    down_code:     ... and are collapsed into this code.
    min_hours:     shortest outage that counts.
    excluded_marketer: marketer whose contracts are not chargeable.
    excluded_codes:    terminal codes never billed.
    billed_month:  Persian month label ``YYYY/M`` that is billed.
    purge_months:  month labels purged from the monthly fact after the run.
    free_hours:    monthly allowance per terminal, month and marketer.
    tariff:        price bands, see ``DEFAULT_TARIFF``.
    bucket_seconds: width of fixed time buckets where a job splits a key's rows
                   by time without sizing them (skew control).
    rows_per_bucket: target rows per window partition when one terminal's log
                   is split into time buckets sized from its volume.
    """

    horizon: dt.datetime = ts("2021-03-21 00:00:00")
    as_of: dt.datetime = ts("2022-12-22 00:00:00")
    period_start: dt.datetime = ts("2022-06-22 00:00:00")
    stage_from: dt.datetime = ts("2021-03-21 00:00:00")
    down_above: int = 90
    down_code: int = 98
    min_hours: int = 3
    excluded_marketer: int = 999
    excluded_codes: tuple[str, ...] = ()
    billed_month: str = "1401/4"
    purge_months: tuple[str, ...] = ("1401/5",)
    free_hours: int = 24
    tariff: tuple[tuple[int, int, int, int], ...] = field(default=DEFAULT_TARIFF)
    bucket_seconds: int = 6 * 3600
    rows_per_bucket: int = 2_000_000

    def with_(self, **changes) -> "RunParams":
        return replace(self, **changes)
