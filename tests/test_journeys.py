"""Pages seen together, purchase steps, recovery times and segments against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tidewater.operators.health import alarm_recovery
from tidewater.operators.journeys import also_viewed, funnel
from tidewater.operators.segments import segments
from tidewater.plans import edges, logs, ml


def at(seconds):
    return dt.datetime.fromtimestamp(1772323200 + seconds, dt.timezone.utc)


def best_pages(rows, k=5):
    """``rows``: (session, url)."""
    sessions = defaultdict(set)
    for session, url in rows:
        sessions[session].add(url)
    views = Counter(url for urls in sessions.values() for url in urls)
    together = Counter(pair for urls in sessions.values() for pair in permutations(urls, 2))
    found = defaultdict(list)
    for (a, b), n in together.items():
        if n >= 2:
            found[a].append((-n / (views[a] + views[b] - n), b, n))
    return {(a, rank, b, n, -score) for a, bs in found.items() for rank, (score, b, n) in enumerate(sorted(bs)[:k], 1)}


@pytest.mark.parametrize("wide", [0, 3, 8, 100])
def test_also_viewed_is_the_same_for_any_width(spark, wide):
    draw = random.Random(wide)
    rows = {(f"ip{s}", f"/{int(draw.random() ** 2 * 30)}") for s in range(25) for _ in range(draw.choice([1, 3, 5, 25]))}
    pages = spark.createDataFrame([(ip, at(0), url) for ip, url in rows], "ip string, session_start timestamp, url string")
    got = {tuple(r) for r in also_viewed(pages, wide=wide).collect()}
    assert got == best_pages(rows)


def test_also_viewed_pages_of_the_log(spark, small_dir):
    from tidewater.operators.sessions import session_pages
    pages = session_pages(logs._clicks(spark, small_dir)).where("ip <> 'error' and url <> '[error]'").collect()
    assert {tuple(r) for r in logs.also_viewed_pages(spark, small_dir).collect()} == best_pages(
        [((r.ip, r.session_start), r.url) for r in pages])


def loop_funnel(clicks, prefixes, gap=1800):
    by_ip = defaultdict(list)
    for seq, time, ip, url in sorted(set(clicks), key=lambda c: (c[1], c[0])):
        visits = by_ip[ip]
        if not visits or (time - visits[-1][-1][0]).total_seconds() > gap:
            visits.append([])
        visits[-1].append((time, url))
    reached = defaultdict(Counter)
    for visit in (v for visits in by_ip.values() for v in visits):
        day, step = (visit[0][0] - dt.timedelta(seconds=1)).date(), 0
        reached[day][0] += 1
        for _, url in visit:
            if step < len(prefixes) and url.startswith(prefixes[step]):
                step += 1
                reached[day][step] += 1
    return {(day, s, n[s], n[s] / n[1] if n[1] else None) for day, n in reached.items() for s in range(1, len(prefixes) + 1)}


def test_funnel_needs_the_order_of_steps(spark):
    clicks = [(1, at(0), "a", "/p"), (2, at(5), "a", "/c"), (3, at(5), "a", "/p/pay"), (4, at(9), "a", "/pay"),
              (5, at(0), "b", "/c"), (6, at(0), "b", "/p"), (7, at(86400), "c", "/x"), (8, at(3 * 86400), "c", "/x")]
    df = spark.createDataFrame(clicks, "seq long, batch_time timestamp, ip string, url string")
    steps = ("/p", "/c", "/pay")
    assert {tuple(r) for r in funnel(df, steps).collect()} == loop_funnel(clicks, steps)


def test_checkout_funnel_of_the_log(spark, small_dir):
    from tidewater.operators.logs import click_rows
    from tidewater.sources.tables import read_table
    clicks = click_rows(read_table(spark, small_dir, "edge_lines")).where("ip <> 'error'").select("seq", "batch_time", "ip", "url")
    want = loop_funnel([(r.seq, r.batch_time.astimezone(dt.timezone.utc), r.ip, r.url) for r in clicks.collect()], edges.PURCHASE_STEPS)
    assert {tuple(r) for r in edges.checkout_funnel(spark, small_dir).collect()} == want


def test_recovery_skips_short_calm_and_other_episodes(spark):
    verdicts = "ok alarm alarm ok ok insufficient ok alarm ok ok ok ok alarm ok".split()
    alarm = spark.createDataFrame([(at(t), 1, v) for t, v in enumerate(verdicts)], "window_end timestamp, failure long, verdict string")
    got = sorted(alarm_recovery(alarm, hold=3).select(
        *[(F.unix_seconds(c) - 1772323200).alias(c) for c in ("first_tick", "last_tick", "recovered_at")], "recovery_s").collect())
    assert [tuple(r) for r in got] == [(1, 2, 8, 6), (7, 7, 8, 1), (12, 12, None, None)]


def test_segments_do_not_depend_on_units(spark, small_dir, tmp_path):
    found = ml.customer_segments(spark, small_dir, profile_path=f"{tmp_path}/a").where("income is not null")
    in_thousands = segments(found.select("seq", (F.col("income") / 1000).alias("income"), "age"), ["income", "age"], 5, f"{tmp_path}/b")
    both = found.join(in_thousands.select("seq", F.col("segment").alias("other")), "seq")
    assert both.count() == found.count() and both.where("segment = other").count() >= 0.99 * both.count()
    profile = spark.read.parquet(f"{tmp_path}/a").orderBy("segment").collect()
    assert [r.segment for r in profile] == list(range(5)) and sum(r.size for r in profile) == found.count()
    assert [r.mean_income for r in profile] == sorted(r.mean_income for r in profile)


def test_few_distinct_points_are_segments_of_their_own(spark, tmp_path):
    points = spark.createDataFrame([(1, 5.0, 1.0), (2, 3.0, 1.0), (3, 5.0, 1.0)], "seq long, income double, age double")
    got = segments(points, ["income", "age"], 5, f"{tmp_path}/p")
    assert sorted((r.seq, r.segment) for r in got.collect()) == [(1, 1), (2, 0), (3, 1)]
    assert segments(points.limit(0), ["income", "age"], 5, f"{tmp_path}/q").count() == 0
