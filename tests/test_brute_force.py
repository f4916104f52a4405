"""Queries without SQL, checked against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidewater.plans import logs, ml, posts, sources
from tidewater.sources.tables import read_table

UTC = dt.timezone.utc


def _seconds(ts):
    return int(ts.replace(tzinfo=UTC).timestamp()) if ts.tzinfo is None else int(ts.timestamp())


def test_envelope_lines_decode_like_python(spark, odd_dir):
    env = read_table(spark, odd_dir, "log_envelopes").collect()
    want = {r["event_id"]: bytes(r["body"]).decode("utf-8", errors="replace") for r in env}
    got = {r["event_id"]: r["value"] for r in sources.envelope_lines(spark, odd_dir).collect()}
    assert got == want


def test_envelope_report_counts_bad_and_empty_bodies(spark, odd_dir):
    env = {r["event_id"]: r for r in read_table(spark, odd_dir, "log_envelopes").collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for r in env.values():
        host = (r["headers"] or {}).get("host")
        body = bytes(r["body"])
        try:
            body.decode("utf-8")
            bad = 0
        except UnicodeDecodeError:
            bad = 1
        w = want[host]
        w[0] += 1
        w[1] += bad
        w[2] += int(len(body) == 0)
    got = {r["host"]: [r["envelopes"], r["bad_utf8"], r["empty"]]
           for r in sources.envelope_decode_report(spark, odd_dir).collect()}
    assert got == dict(want)


def test_topic_lines_keep_listed_topics_once(spark, odd_dir):
    rec = read_table(spark, odd_dir, "topic_records").collect()
    want = {(r["topic"], r["partition"], r["offset"]): bytes(r["value"]).decode("utf-8", errors="replace")
            for r in rec if r["topic"] == "testLogs" and r["value"] is not None}
    got = {(r["topic"], r["partition"], r["offset"]): r["value"]
           for r in sources.topic_lines(spark, odd_dir).collect()}
    assert got == want


def test_trending_hashtags(spark, small_dir):
    rows = read_table(spark, small_dir, "posts", ["post_id", "arrival_ts", "text"]).collect()
    uniq = {r["post_id"]: r for r in rows}
    per_sec = defaultdict(Counter)
    seconds = []
    for r in uniq.values():
        bt = _seconds(r["arrival_ts"]) + 1
        seconds.append(bt)
        for w in r["text"].split(" "):
            w = w.lower()
            if w.startswith("#") and len(w) > 1:
                per_sec[bt][w] += 1
    want = set()
    for t in range(min(seconds), max(seconds) + 1):
        window = Counter()
        for s in range(t - 299, t + 1):
            window.update(per_sec.get(s, {}))
        ranked = sorted(window.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        want.update((t, i + 1, tag, n) for i, (tag, n) in enumerate(ranked))
    got = {(_seconds(r["window_end"]), r["rank"], r["tag"], r["n"])
           for r in posts.trending_hashtags(spark, small_dir).collect()}
    assert got == want


def test_approximate_distinct_ips_within_five_percent(spark, mid_dir):
    exact = {r["hour_start"]: r["ips"] for r in logs.distinct_ips_hourly(spark, mid_dir).collect()}
    approx = {r["hour_start"]: r["ips"] for r in logs.approx_distinct_ips_hourly(spark, mid_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_approximate_quantiles_within_one_percent_of_rank(spark, mid_dir):
    from tidewater.operators.logs import parsed, with_event_time
    from tidewater.functions.logs import all_digits, hour_start
    lines = read_table(spark, mid_dir, "access_lines", ["seq", "arrival_ts", "value"])
    p = with_event_time(parsed(lines, ["seq"]).where("is_valid")).where(
        F.col("event_time").isNotNull() & all_digits(F.col("bytes")))
    vals = defaultdict(dict)
    for r in p.select("seq", hour_start(F.col("event_time")).alias("h"), F.col("bytes").cast("long").alias("b")).collect():
        vals[r["h"]][r["seq"]] = r["b"]
    for r in logs.approx_bytes_quantiles_hourly(spark, mid_dir).collect():
        xs = sorted(vals[r["hour_start"]].values())
        n = len(xs)
        assert r["requests"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approximate_top_urls_meet_the_bound(spark, small_dir):
    got = Counter(tuple(r) for r in logs.approx_top_urls_sliding(spark, small_dir).collect())
    assert got == Counter(tuple(r) for r in logs.top_urls(spark, small_dir).collect())


def test_cluster_purity_and_regression_error(spark, mid_dir):
    pred = ml.kmeans_predict(spark, mid_dir).collect()
    by_cluster = defaultdict(Counter)
    for r in pred:
        by_cluster[r["cluster"]][r["label"]] += 1
    want = {}
    for c, labels in by_cluster.items():
        n = sum(labels.values())
        label, count = sorted(labels.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        want[c] = (n, label, count / n)
    got = {r["cluster"]: (r["n"], r["majority_label"], r["purity"])
           for r in ml.kmeans_cluster_purity(spark, mid_dir).collect()}
    assert got.keys() == want.keys()
    for c in want:
        assert got[c][:2] == want[c][:2] and abs(got[c][2] - want[c][2]) < 1e-12

    rp = ml.regression_predict(spark, mid_dir).collect()
    errs = defaultdict(list)
    for r in rp:
        errs[r["batch_time"]].append((r["prediction"] - r["label"]) ** 2)
    got = {r["batch_time"]: (r["n"], r["mse"]) for r in ml.regression_error_by_batch(spark, mid_dir).collect()}
    assert got.keys() == errs.keys()
    for bt, e in errs.items():
        assert got[bt][0] == len(e) and abs(got[bt][1] - sum(e) / len(e)) < 1e-9


def test_post_archive_limit_on_stored_posts(spark, mid_dir):
    """With 2,500 posts the default limit of 1,000 cuts the feed."""
    kept = posts.capped_capture(spark, mid_dir)
    per = Counter(r["batch_time"] for r in kept.collect())
    total, order = 0, sorted(per)
    for i, bt in enumerate(order):
        total += per[bt]
        if total > 1000:
            assert i == len(order) - 1
    assert total > 1000
