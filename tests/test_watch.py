"""The daily report and the site watch against plain loops, with late files, cuts within seconds and restarts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidewater.operators.logs import access_log_table, click_rows, request_urls
from tidewater.operators.sessions import session_spans
from tidewater.plans import logs
from tidewater.sources import streams as SS
from tidewater.sources.tables import read_table
from tidewater.streaming import watch

from test_streaming import _land


def test_daily_report_corrects_published_days(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "edge_lines", ["seq", "arrival_ts", "value"])
    base = str(tmp_path)
    (tmp_path / "in").mkdir()
    # Any part of any day may land last.
    for parts in ((0, 1), (2,)):
        _land(lines.withColumn("_p", F.abs(F.hash("seq")) % 3), base, parts)
        watch.daily_report_stream(SS.line_stream(spark, f"{base}/in", 1), f"{base}/out", f"{base}/ckpt")
    got = {r.day: tuple(r)[1:] for r in watch.read_report(spark, f"{base}/out").collect()}

    day = lambda time: time.astimezone(dt.timezone.utc).date()
    rows, urls = defaultdict(list), defaultdict(Counter)
    for r in access_log_table(lines).collect():
        rows[day(r.arrival_ts)].append(r)
    for r in request_urls(lines).where("url <> '[error]'").collect():
        urls[day(r.batch_time - dt.timedelta(seconds=1))][r.url] += 1
    spans = session_spans(click_rows(lines).where("ip <> 'error'")).collect()
    sessions = Counter(day(r.session_start - dt.timedelta(seconds=1)) for r in spans)
    want = {}
    for d, rs in rows.items():
        good = [r for r in rs if r.is_valid]
        want[d] = (len(rs), len(rs) - len(good), len({r.ip for r in good if r.ip}),
                   sum(int(r.bytes) for r in good if r.bytes.isascii() and r.bytes.isdigit() and len(r.bytes) <= 18),
                   sum(r.status[0] == "5" for r in good), sessions[d], min(urls[d], key=lambda u: (-urls[d][u], u)))
    assert got == want


def loop_notices(ticks, heard, silence=60, pause=1800):
    sent, last = set(), {}
    for tick in sorted(ticks, key=lambda r: r.window_end):
        t = int(tick.window_end.timestamp())
        quiet = not any(s in heard for s in range(t - silence + 1, t + 1))
        for kind, trouble in (("errors", tick.verdict == "alarm"), ("silence", quiet)):
            if trouble and t - last.get(kind, t - pause) >= pause:
                last[kind] = t
                sent.add((t, kind, tick.success, tick.failure))
    return sent


def test_site_watch_sends_each_notice_once(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "access_lines", ["seq", "arrival_ts", "value"]).where("arrival_ts is not null")
    low, high = (int(x.timestamp() * 1e6) for x in lines.agg(F.min("arrival_ts"), F.max("arrival_ts")).first())
    # Cuts fall anywhere within a second.
    lines = lines.withColumn("_p", F.least(F.lit(4), F.floor((F.unix_micros("arrival_ts") - low) * 5 / (high - low))).cast("int"))
    base, sent = str(tmp_path), []
    (tmp_path / "in").mkdir()
    for part in range(5):
        _land(lines, base, [part])
        watch.site_watch_stream(SS.line_stream(spark, f"{base}/in"), f"{base}/out", f"{base}/ckpt", sent.append, pause=600, silence=20)
    ticks = [r for r in logs.error_alarm(spark, small_dir).collect() if r.window_end.timestamp() < high // 10 ** 6 + 1]
    heard = {int(r.arrival_ts.timestamp()) + 1 for r in lines.select("arrival_ts").collect()}
    want = loop_notices(ticks, heard, silence=20, pause=600)
    assert len(want) > 3
    key = lambda r: (int(r.sent_at.timestamp()), r.kind, r.success, r.failure)
    assert len(sent) == len(want) and set(map(key, sent)) == want
    assert set(map(key, watch.read_notices(spark, f"{base}/out").collect())) == want
