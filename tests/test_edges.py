"""Jobs over late edge lines against plain loops on the stored table."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tidewater.plans import edges, logs
from tidewater.operators import logs as O
from tidewater.sources.tables import access_lines, read_table


def _lines(spark, folder):
    return {r.seq: r for r in read_table(spark, folder, "edge_lines", ["seq", "arrival_ts", "landed_ts"]).collect()}


def test_daily_peak_load(spark, small_dir):
    per_second = Counter(int(r.arrival_ts.timestamp()) + 1 for r in _lines(spark, small_dir).values())
    load, want = 0, {}
    for t in range(min(per_second), max(per_second) + 1):
        load += per_second[t] - per_second[t - 300]
        day = dt.datetime.fromtimestamp(t, dt.timezone.utc).date()
        if day not in want or load > want[day][0]:
            want[day] = (load, t)
    got = {r.day: (r.peak_lines, int(r.peak_end.timestamp())) for r in edges.daily_peak_load(spark, small_dir).collect()}
    assert got == want


def test_lateness_limit_losses(spark, small_dir):
    lines = sorted(_lines(spark, small_dir).values(), key=lambda r: r.landed_ts)
    clock = newest = landed = None
    late = []
    for r in lines:
        if r.landed_ts != landed:
            clock, landed = newest, r.landed_ts
        late.append((clock - r.arrival_ts).total_seconds() if clock else 0)
        newest = max(newest or r.arrival_ts, r.arrival_ts)
    got = {r.limit_s: r.lost for r in edges.lateness_limit_losses(spark, small_dir).collect()}
    assert got == {limit: sum(s > limit for s in late) for limit in edges.LATENESS_LIMITS}


def test_broken_links_and_session_depth_add_up(spark, small_dir):
    log = O.access_log_table(access_lines(spark, small_dir)).where("is_valid and status = '404'").collect()
    got = logs.broken_links(spark, small_dir).collect()
    assert sum(r.hits for r in got) == len(log)
    known = {r.referer for r in log} - {"-", ""}
    assert all((r.top_referer in known) if r.linking_pages else r.top_referer is None for r in got)
    depth = logs.url_sessions_depth(spark, small_dir).collect()
    assert sum(r.sessions for r in depth) == logs.sessions(spark, small_dir).count()
