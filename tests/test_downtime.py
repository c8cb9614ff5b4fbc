"""Down time by fate, site outages and repair speed against plain Python over the same intervals and contracts."""

import datetime as dt
from collections import defaultdict

import pytest

from downledger.operators.neighbors import running_sums
from downledger.params import RunParams, ts
from downledger.plans import close, downtime, reports, service
from downledger.sources.tables import Tables

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def states(spark, folder):
    return service.state_intervals(Tables(spark, folder), RunParams()).collect()


@pytest.fixture(scope="module")
def register(spark, folder):
    found = defaultdict(list)
    for row in close.terminal_directory(spark, folder).collect():
        found[row.terminal_id].append(row)
    return found


def covered(periods, start, end):
    """Hours of ``start..end`` inside at least one of ``periods``."""
    hours, at = 0.0, start
    for a, b in sorted(periods):
        a, b = max(a, at), min(b, end)
        if a < b:
            hours, at = hours + (b - a) / HOUR, b
    return hours


def test_site_outages(spark, folder, states, register):
    sites = defaultdict(list)
    for s in states:
        for site in {r.network_address for r in register.get(s.terminal_id, ()) if r.network_address is not None}:
            if s.start_ts < s.end_ts:
                sites[site].append(s)
    expected = []
    for site, own in sites.items():
        if len({s.terminal_id for s in own}) < 2:
            continue
        edges, spans = sorted({e for s in own for e in (s.start_ts, s.end_ts)}), []
        for a, b in zip(edges, edges[1:]):
            now = [s for s in own if s.start_ts <= a < s.end_ts]
            if len(now) >= 2 and all(s.status == 98 for s in now):
                seen = {s.terminal_id for s in now}
                if spans and spans[-1][1] == a:
                    spans[-1] = (spans[-1][0], b, spans[-1][2] | seen)
                else:
                    spans.append((a, b, seen))
        expected += [(site, a, b, len(seen), (b - a) / HOUR) for a, b, seen in spans if b - a >= 3 * HOUR]
    assert sorted(map(tuple, downtime.site_outages(spark, folder).collect())) == sorted(expected)


def test_marketer_repair_speed(spark, folder):
    as_of, pieces = RunParams().as_of, defaultdict(list)
    for p in sorted(reports.effective_marketer_timeline(spark, folder).collect(), key=lambda p: p.from_ts):
        own = pieces[p.terminal_code]
        if own and own[-1][2] == p.marketer_id and own[-1][1] == p.from_ts:
            own[-1] = (own[-1][0], p.to_ts, p.marketer_id)
        else:
            own.append((p.from_ts, p.to_ts, p.marketer_id))
    watched = defaultdict(list)
    for o in close.outages_df(Tables(spark, folder)).collect():
        for start, end, marketer in pieces.get(o.serial[-5:] if len(o.serial or "") >= 5 else None, ()):
            if start <= o.start_ts < end:
                still_open = o.end_ts == as_of and o.end_status == 98
                watched[marketer].append(((min(o.end_ts, end) - o.start_ts) / HOUR, end >= o.end_ts and not still_open))
    rows = downtime.marketer_repair_speed(spark, folder).collect()
    assert len(rows) == 5 * len(watched)
    for r in rows:
        own, share = watched[r.marketer_id], 1.0
        for length in sorted({x for x, done in own if done and x <= r.limit_hours}):
            share *= 1 - own.count((length, True)) / sum(x >= length for x, _ in own)
        assert (r.outages, r.repaired) == (len(own), sum(done and x <= r.limit_hours for x, done in own))
        assert r.still_down == pytest.approx(share, abs=1e-9)


def test_running_sums_carry_over_empty_and_full_buckets(spark):
    rows = [(k, at // 10, at, at % 3 - 1, 1) for k in ("a", "b") for at in (1, 4, 9, 30, 31, 55)]
    df = spark.createDataFrame(rows, "k string, bucket int, at int, x int, n int")
    found = running_sums(df, ["k"], "bucket", "at", ["x", "n"]).collect()
    for r in found:
        before = [q for q in rows if q[0] == r.k and q[2] <= r.at]
        assert (r.x, r.n) == (sum(q[3] for q in before), len(before))
    assert len(found) == len(rows)
