"""Hand-built rows for the corner cases of each rule (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions import logs as L
from tidewater.functions.vectors import parse_labeled, parse_vector
from tidewater.operators import health as H
from tidewater.operators import sessions as S
from tidewater.operators import windows as W
from tidewater.operators.logs import parsed
from tidewater.plans.posts import capped

UTC = dt.timezone.utc
SAMPLE = '10.0.0.46 - - [01/Jan/2024:00:03:52 +0000] "GET /click/9 HTTP/1.1" 302 - "-" "agent/4"'


def _parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value string")
    return {r["seq"]: r for r in parsed(df, ["seq"]).collect()}


def test_log_grammar(spark):
    rows = _parse(spark, [
        SAMPLE.replace("10.0.0.46", "999.1.1.1"),
        SAMPLE.replace("10.0.0.46", "example.org"),
        SAMPLE.replace("10.0.0.46", "::1"),
        SAMPLE.replace("10.0.0.46", ""),
        SAMPLE.rsplit(' "-"', 1)[0],
        SAMPLE + " ",
        SAMPLE + ' "x"',
        SAMPLE + "\n",
        None,
        "",
    ])
    assert rows[0]["is_valid"] and rows[0]["ip"] == "999.1.1.1"
    assert not rows[1]["is_valid"] and not rows[2]["is_valid"]
    assert rows[3]["is_valid"] and rows[3]["ip"] is None
    assert not rows[4]["is_valid"] and not rows[5]["is_valid"]
    assert rows[6]["is_valid"] and rows[6]["agent"] == 'agent/4" "x'
    assert not rows[7]["is_valid"] and rows[7]["request"] is None
    assert not rows[8]["is_valid"] and not rows[9]["is_valid"]
    assert rows[0]["time_text"] == "[01/Jan/2024:00:03:52 +0000]" and rows[0]["bytes"] == "-"


def test_event_time(spark):
    texts = ["[01/Jan/2024:03:00:00 +0200]", "[01/Jan/2024:03:00:00]", "[32/Jan/2024:03:00:00 +0000]",
             "[1/Jan/2024:03:00:00 +0000]", "[-]", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(L.event_time(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 3, 0, 0)
    assert got[1:] == [None] * 5


@pytest.mark.parametrize("req, strict, lenient", [
    ("GET /a HTTP/1.1", "/a", "/a"),
    ("GET /a HTTP/1.1   ", "/a", "/a"),
    ("GET /a", "[error]", "/a"),
    ("GET /a b HTTP/1.1", "[error]", "/a"),
    ("-", "[error]", "[error]"),
    ("", "[error]", "[error]"),
    ("GET  /a", "", ""),
])
def test_url_rules(spark, req, strict, lenient):
    df = spark.createDataFrame([(req,)], "r string")
    row = df.select(L.strict_url(F.lit(True), F.col("r")), L.lenient_url(F.lit(True), F.col("r"))).first()
    assert (row[0], row[1]) == (strict, lenient)


def test_bad_line_markers(spark):
    df = spark.createDataFrame([("x",)], "r string")
    row = df.select(L.strict_url(F.lit(False), F.col("r")), L.lenient_url(F.lit(False), F.col("r"))).first()
    assert (row[0], row[1]) == ("[error]", "error")


def test_one_hit_counts_for_300_ticks(spark):
    per_sec = spark.createDataFrame([("/a", dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=UTC), 1)],
                                    "url string, batch_time timestamp, n long")
    t0 = int(dt.datetime(2024, 1, 1, tzinfo=UTC).timestamp())
    got = W.sliding_counts(per_sec, ["url"], last_tick=t0 + 1000)
    ticks = sorted(int(r[0].replace(tzinfo=UTC).timestamp()) - t0 for r in got.collect())
    assert ticks == list(range(1, 301))


def test_windows_cross_block_boundaries(spark):
    """Brute force: counts per tick equal a direct sum over the window."""
    t0 = int(dt.datetime(2024, 1, 1, tzinfo=UTC).timestamp())
    hits = [(k, t0 + s, n) for k, s, n in [("a", 3500, 2), ("a", 3599, 1), ("a", 3600, 4), ("b", 3700, 1),
                                           ("a", 3890, 1), ("a", 7300, 3), ("b", 3601, 2)]]
    per_sec = spark.createDataFrame(
        [(k, dt.datetime.fromtimestamp(s, UTC), n) for k, s, n in hits], "url string, batch_time timestamp, n long")
    got = {(int(r[0].replace(tzinfo=UTC).timestamp()), r[1]): r[2]
           for r in W.sliding_counts(per_sec, ["url"], size=300, block=3600).collect()}
    last = max(s for _, s, _ in hits)
    want = {}
    for t in range(t0, last + 1):
        for key in ("a", "b"):
            n = sum(c for k, s, c in hits if k == key and t - 299 <= s <= t)
            if n:
                want[(t, key)] = n
    assert got == want


@pytest.mark.parametrize("success, failure, verdict, has_ratio", [
    (50, 50, "insufficient", True), (68, 34, "ok", True), (67, 34, "alarm", True), (0, 101, "alarm", False),
])
def test_alarm_rule(spark, success, failure, verdict, has_ratio):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), success, failure)],
                               "window_end timestamp, success long, failure long")
    row = H.error_alarm(df).first()
    assert row["verdict"] == verdict
    assert (row["ratio"] is not None) == has_ratio


def _clicks(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime.fromtimestamp(1704067200 + s, UTC), ip, url) for i, (s, ip, url) in enumerate(rows)],
        "seq long, batch_time timestamp, ip string, url string")


def test_session_cap_and_length(spark):
    clicks = _clicks(spark, [(i, "1.2.3.4", f"/{i + 1}") for i in range(12)])
    row = S.sessions(clicks).first()
    assert row["session_length"] == 12
    assert row["clickstream"] == [f"/{i}" for i in range(1, 11)]
    upd = {r["seq"]: r for r in S.session_updates(clicks).collect()}
    assert upd[2]["session_length"] == 3 and upd[2]["clickstream"] == ["/1", "/2", "/3"]
    assert upd[11]["clickstream"] == [f"/{i}" for i in range(1, 11)]


def test_session_gap_boundary(spark):
    clicks = _clicks(spark, [(0, "a", "/x"), (1800, "a", "/y"), (3601, "a", "/z"), (5, None, "/n"),
                             (6, "error", "error")])
    got = sorted((r["ip"] or "", r["session_length"]) for r in S.sessions(clicks).collect())
    assert got == [("", 1), ("a", 1), ("a", 2), ("error", 1)]


def test_session_copies_count_once(spark):
    clicks = _clicks(spark, [(0, "a", "/x"), (1, "a", "/y")])
    doubled = clicks.unionByName(clicks)
    row = S.sessions(doubled).first()
    assert row["session_length"] == 2 and row["clickstream"] == ["/x", "/y"]


def test_capture_keeps_the_batch_that_passes_the_limit(spark):
    rows = []
    pid = 0
    for sec, n in [(1, 600), (2, 400), (3, 5), (4, 7)]:
        for _ in range(n):
            rows.append((pid, dt.datetime.fromtimestamp(1704067200 + sec, UTC)))
            pid += 1
    posts = spark.createDataFrame(rows, "post_id long, batch_time timestamp")
    kept = capped(posts, 1000)
    assert kept.count() == 1005
    assert kept.select("batch_time").distinct().count() == 3


@pytest.mark.parametrize("text, label, features", [
    ("(1.0,[0.0,2.0])", 1.0, [0.0, 2.0]),
    ("(1.0,(2,[1],[2.0]))", 1.0, [0.0, 2.0]),
    ("1.0,0.0 2.0", 1.0, [0.0, 2.0]),
    (" ( -1e1 , [ .5 , 1. ] ) ", -10.0, [0.5, 1.0]),
    ("(1.0,[abc,12])", None, None),
    ("(1.0,(2,[0,1],[2.0]))", None, None),
    ("", None, None),
])
def test_labeled_points(spark, text, label, features):
    df = spark.createDataFrame([(text,)], "value string")
    row = df.select(parse_labeled(F.col("value")).alias("p")).first()["p"]
    assert (row["label"], row["features"]) == (label, features)


@pytest.mark.parametrize("text, features", [
    ("[1.0,2]", [1.0, 2.0]), ("(3,[0,2],[5,6])", [5.0, 0.0, 6.0]), (" [ 5.5E+01 , 28 ] ", [55.0, 28.0]),
    ("[1.0]", [1.0]), ("[abc,12]", None), ("", None), ("(2,[0,5],[1,2])", None),
])
def test_vectors(spark, text, features):
    df = spark.createDataFrame([(text,)], "value string")
    assert df.select(parse_vector(F.col("value"))).first()[0] == features


def test_sessions_across_day_blocks_match_a_plain_loop(spark):
    """Made-up clicks over three days, with sessions that run through midnight."""
    import random
    rng = random.Random(7)
    rows, seq = [], 0
    for ip in ["a", "b", None, "error"]:
        t = 86400 - 4000 + rng.randrange(100)
        while t < 3 * 86400:
            rows.append((seq, t, ip, f"/{rng.randrange(5)}"))
            seq += 1
            t += rng.choice([1, 30, 600, 1799, 1800, 1801, 5000])
    clicks = spark.createDataFrame(
        [(q, dt.datetime.fromtimestamp(1704067200 + t, UTC), ip, u) for q, t, ip, u in rows],
        "seq long, batch_time timestamp, ip string, url string")
    want = set()
    by_ip = {}
    for q, t, ip, u in sorted(rows, key=lambda r: (str(r[2]), r[1], r[0])):
        by_ip.setdefault(ip, []).append((t, q, u))
    for ip, clicks_of in by_ip.items():
        sess = []
        for t, q, u in clicks_of:
            if not sess or t - sess[-1][-1][0] > 1800:
                sess.append([])
            sess[-1].append((t, q, u))
        for s in sess:
            want.add((ip, s[0][0], s[-1][0], len(s), tuple(u for _, _, u in s[:10])))
    got = {(r["ip"], int(r["session_start"].timestamp()) - 1704067200, int(r["last_seen"].timestamp()) - 1704067200,
            r["session_length"], tuple(r["clickstream"])) for r in S.sessions(clicks).collect()}
    assert got == want
    upd = {r["seq"]: (r["session_length"], len(r["clickstream"])) for r in S.session_updates(clicks).collect()}
    assert len(upd) == len(rows)


def test_pruned_top_k_equals_full_ranking(spark):
    """Made-up per-second counts with many keys and ties; pruning must not change the top 10."""
    import random
    rng = random.Random(3)
    t0 = 1704067200
    rows = []
    for s in range(0, 1500, 3):
        for _ in range(rng.randrange(1, 8)):
            key = f"/k{min(int(rng.paretovariate(1.2)), 40)}"
            rows.append((key, dt.datetime.fromtimestamp(t0 + s, UTC), rng.randrange(1, 4)))
    per_sec = (spark.createDataFrame(rows, "url string, batch_time timestamp, n long")
               .groupBy("url", "batch_time").agg(F.sum("n").alias("n")))
    full = W.top_k_per_tick(W.sliding_counts(per_sec, ["url"]), "url", 10)
    pruned = W.sliding_top_k(per_sec, "url", 10)
    assert sorted(tuple(r) for r in pruned.collect()) == sorted(tuple(r) for r in full.collect())


@pytest.mark.parametrize("query, want", [
    ("select url, count(*) as n from requests group by url order by n desc, url limit 1", [(1, "/a", 2), (2, "/c", 1)]),
    ("select distinct agent from requests", [(1, "x"), (1, "y"), (2, "x")]),
    ("select count(*) as n from requests where status = 404;", [(1, 2), (2, 0)]),
    ("select url, row_number() over (order by url desc) as r from requests where agent = 'x'",
     [(1, "/a", 1), (2, "/c", 2), (2, "/d", 1)]),
    ("with m as (select max(status) as s from requests) select s from m", [(1, 404), (2, 200)]),
])
def test_sql_sees_one_batch_only(spark, query, want):
    """Made-up requests of two batches."""
    from tidewater.operators.batch_sql import run_per_batch
    rows = spark.createDataFrame([(1, "/a", 200, "x"), (1, "/a", 404, "y"), (1, "/b", 404, "y"), (2, "/c", 200, "x"),
                                  (2, "/d", 200, "x")], "batch_time int, url string, status int, agent string")
    assert sorted(tuple(r) for r in run_per_batch(rows, query).collect()) == want


def test_requests_sql_runs_per_batch(spark, small_dir):
    from tidewater.plans.logs import request_records, requests_sql
    got = requests_sql(spark, small_dir, "select url from requests where status = 500")
    want = request_records(spark, small_dir).where("status = 500").select("batch_time", "url")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_vectors_with_huge_indices_are_null(spark):
    rows = spark.createDataFrame([("(3,[99999999999],[1.0])",), ("(1,(3,[99999999999],[1.0]))",)], "text string")
    got = rows.select(parse_vector(F.col("text")).alias("v"), parse_labeled(F.col("text")).alias("p")).collect()
    assert all(r.v is None and r.p.features is None for r in got)
