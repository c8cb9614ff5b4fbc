"""Outages kept up to date per terminal with Spark's keyed state.

A batch touches only the terminals that it has readings of.  Readings arrive in the
order of ``logged_at`` and count only when at most ``max_late_hours`` old, so whatever
lies further back than that is settled.  Of a terminal's past the state therefore
keeps one settled status, the state it opened, and the readings and outages that late
ones can still change.  Each batch puts out the outages that are new or changed, and
withdraws those that late readings have dissolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from downledger.functions.calendar import lit_ts, micros_between
from downledger.functions.codes import collapse_status
from downledger.params import RunParams

_SECOND = 1_000_000
#: Stands for a NULL status; it is the smallest, as NULL comes first.
_UNREAD = -(2**31)

#: ``end_us`` is NULL where an outage is withdrawn.
CHANGES = "terminal_id long, start_us long, end_us long, end_status int"
_STATE = (
    "clock long, seen boolean, last_status int, open_start long, open_status int, "
    "times array<long>, arrivals array<long>, statuses array<int>, starts array<long>, ends array<long>, end_statuses array<int>"
)


def from_micros(us: Column) -> Column:
    """Inverse of the microseconds since 1970 in ``CHANGES``."""
    return F.timestamp_add("MICROSECOND", us, lit_ts("1970-01-01 00:00:00"))


def outage_changes(readings: DataFrame, params: RunParams = RunParams(), max_late_hours: int = 24) -> DataFrame:
    """A stream of changed outages (``CHANGES``) from a stream of readings in ``logged_at`` order.

    Later rows of an outage replace earlier ones.  All rules are those of the outage
    report; an outage that is still open ends at the run time until it is closed.
    """
    epoch = lit_ts("1970-01-01 00:00:00")
    late = F.timestamp_add("HOUR", F.lit(max_late_hours), F.col("reading_ts"))
    rows = readings.where((F.col("logged_at") <= late) & (F.col("reading_ts") <= lit_ts(params.as_of))).select(
        "terminal_id",
        micros_between(epoch, F.col("reading_ts")).alias("time"),
        micros_between(epoch, F.col("logged_at")).alias("arrival"),
        F.coalesce(collapse_status(F.col("final_status"), params.down_above, params.down_code), F.lit(_UNREAD)).cast("int").alias("status"),
    )
    horizon, as_of = (int(np.datetime64(moment, "us").astype(np.int64)) for moment in (params.horizon, params.as_of))
    down, shortest, lateness = params.down_code, params.min_hours * 3600 * _SECOND, max_late_hours * 3600 * _SECOND

    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        clock, seen, last, open_start, open_status, *kept = state.get if state.exists else (-(2**62), False, _UNREAD, None, None, *[[]] * 6)
        settled = clock - lateness
        fresh = pd.concat(parts)
        fresh = fresh[fresh["time"] >= settled]
        time, arrival, status = (np.concatenate([np.array(old, np.int64), fresh[name].to_numpy(np.int64)]) for old, name in zip(kept[:3], fresh.columns[1:], strict=True))
        clock = max(clock, int(arrival.max(initial=clock)))
        # of the readings before the horizon, those at the last instant stand for the state there
        before = time < horizon
        needed = ~before | (time == time[before].max(initial=-(2**62)))
        time, arrival, status, before = time[needed], arrival[needed], status[needed], before[needed]
        order = np.lexsort((status, arrival, ~before, np.maximum(time, horizon)))
        time, arrival, status = time[order], arrival[order], status[order]
        event = np.maximum(time, horizon)

        previous = np.concatenate([[last if seen else _UNREAD], status[:-1]]) if len(status) else status
        changed = (event == horizon) | ((previous != _UNREAD) & (status != _UNREAD) & (previous != status))
        opened = [] if open_start is None else [open_start]
        starts = np.concatenate([np.array(opened, np.int64), event[changed]])
        states = np.concatenate([np.array([] if open_start is None else [open_status], np.int64), status[changed]])
        ends, end_states = np.append(starts[1:], as_of)[: len(starts)], np.append(states[1:], states[-1:])
        outage = (states == down) & (ends - starts >= shortest)
        now = {int(s): (int(e), int(c)) for s, e, c in zip(starts[outage], ends[outage], end_states[outage], strict=True)}
        told = dict(zip(kept[3], zip(kept[4], kept[5], strict=True), strict=True))
        changes = [(s, *end) for s, end in now.items() if told.get(s) != end] + [(s, None, None) for s in told if s not in now]

        past = event < clock - lateness
        if past.any():
            seen, last = True, int(status[past][-1])
            if changed[past].any():
                open_start, open_status = int(event[past & changed][-1]), int(status[past & changed][-1])
        told = {s: end for s, end in now.items() if open_start is None or s >= open_start}
        rest = [values[~past].tolist() for values in (time, arrival, status)]
        state.update((clock, seen, last, open_start, open_status, *rest, list(told), [end for end, _ in told.values()], [code for _, code in told.values()]))
        if changes:
            table = pd.DataFrame(changes, columns=["start_us", "end_us", "end_status"])
            table["end_status"] = table["end_status"].where(table["end_status"] != _UNREAD)
            table.insert(0, "terminal_id", key[0])
            yield table.astype({"end_us": "Int64", "end_status": "Int32"})

    return rows.groupBy("terminal_id").applyInPandasWithState(update, CHANGES, _STATE, "update", GroupStateTimeout.NoTimeout)
