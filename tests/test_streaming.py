"""Streams over files written by the tests equal the batch jobs, across a restart."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from tidewater.plans import logs, posts
from tidewater.sources import streams as SS
from tidewater.sources.tables import read_table
from tidewater.streaming import jobs as J
from tidewater.streaming import posts as PS
from tidewater.streaming.ledger import Ledger

from compare import spark_rows


def _land(df, folder, parts):
    """Write the rows of each ``_p`` value in ``parts`` as one Parquet file in ``folder/in``."""
    for i in parts:
        df.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/_tmp{i}")
        for name in os.listdir(f"{folder}/_tmp{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/_tmp{i}/{name}", f"{folder}/in/part{i:03d}.parquet")


def test_top_urls_stream_equals_batch_after_restart(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "access_lines", ["seq", "arrival_ts", "value", "segment"])
    # Files cut by segment, so later files revisit earlier seconds.
    lines = lines.withColumn("_p", F.abs(F.hash("segment")) % 6).drop("segment")
    base = str(tmp_path)
    os.makedirs(f"{base}/in")
    root, ckpt = f"{base}/out", f"{base}/ckpt"
    whole = lines
    _land(whole, base, range(0, 3))
    J.top_urls_stream(SS.line_stream(spark, f"{base}/in", 2), root, ckpt)
    _land(whole, base, range(3, 6))
    J.top_urls_stream(SS.line_stream(spark, f"{base}/in", 2), root, ckpt)
    got = Counter(spark_rows(J.read_ticks(spark, root).select("window_end", "rank", "url", "n"))[1])
    want = Counter(spark_rows(logs.top_urls(spark, small_dir))[1])
    assert got == want


def test_length_stream_equals_batch(spark, small_dir, tmp_path):
    p = read_table(spark, small_dir, "posts")
    p = p.withColumn("_p", (F.floor(F.unix_seconds("arrival_ts") / 600) % 4).cast("int"))
    base = str(tmp_path)
    os.makedirs(f"{base}/in")
    _land(p, base, range(4))
    root, ckpt = f"{base}/out", f"{base}/ckpt"
    PS.length_stream(SS.records_stream(spark, f"{base}/in", SS.POST_SCHEMA, 1), root, ckpt)
    got = Counter(spark_rows(PS.read_totals(spark, root).select(
        "batch_time", "total_posts", "total_chars", "avg_length"))[1])
    want = Counter(spark_rows(posts.running_length_stats(spark, small_dir))[1])
    assert got == want


def test_ledger_replay_changes_nothing(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert ledger.land(df, 7, "t")
    assert not ledger.land(spark.createDataFrame([(1, "b")], "k int, v string"), 7, "t")
    assert [tuple(r) for r in ledger.latest("t", "k").collect()] == [(1, "a")]


def test_a_second_whose_result_becomes_empty_loses_its_old_rows(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    ledger.land(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 1, "t")
    ledger.land(spark.createDataFrame([], "k int, v string"), 2, "t")
    ledger.land(spark.createDataFrame([(1,)], "k int"), 2, "t__keys")
    assert [tuple(r) for r in ledger.latest("t", "k").collect()] == [(2, "b")]
    ledger.compact("t", "k", 2)
    assert [tuple(r) for r in ledger.latest("t", "k").collect()] == [(2, "b")]


def test_landed_rows_are_read_by_the_hour(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    ledger.land_rows(spark.range(0, 36000, 600).select(F.timestamp_seconds("id").alias("batch_time")), 0)
    some = ledger.rows_between(7200, 7800)
    assert some.count() == 2
    assert "hour" in some._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]


def test_ledger_compaction_keeps_the_newest_rows(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v string")
    ledger.land(rows((1, "a"), (1, "a2"), (2, "b")), 1, "t")
    ledger.land(rows((1, "c")), 2, "t")
    assert ledger.compact("t", "k", 2)
    assert not ledger.compact("t", "k", 2)
    ledger.land(rows((2, "d"), (2, "d2")), 3, "t")
    got = sorted(tuple(r) for r in ledger.latest("t", "k").collect())
    assert got == [(1, "c"), (2, "d"), (2, "d2")]
    ledger.compact("t", "k", 4)
    assert sorted(tuple(r) for r in ledger.latest("t", "k").collect()) == got


def test_a_second_in_two_micro_batches_is_archived_whole(spark, tmp_path):
    """Made-up posts: the limit is passed within the second that arrives in two parts."""
    base = str(tmp_path)
    os.makedirs(f"{base}/in")
    rows = [(1, 10, "one", 0), (2, 10, "two\nlines", 0), (3, 10, "three", 1), (4, 11, "four", 2), (5, 12, "five", 2)]
    posts = spark.createDataFrame(rows, "post_id long, t long, text string, _p int").select(
        "post_id", F.timestamp_seconds("t").alias("arrival_ts"), "text", "_p")
    for part in range(3):
        _land(posts, base, [part])
        PS.archive_stream(spark.readStream.schema("post_id long, arrival_ts timestamp, text string").parquet(f"{base}/in"),
                          f"{base}/out", f"{base}/ckpt", limit=1)
    assert sorted(r.post_id for r in PS.read_kept(spark, f"{base}/out").collect()) == [1, 2, 3]
    assert os.listdir(f"{base}/out/archive") == ["Tweets_11000"]
    assert os.listdir(f"{base}/out/archive/Tweets_11000") == ["part-00000.txt"]
    with open(f"{base}/out/archive/Tweets_11000/part-00000.txt", encoding="utf-8") as file:
        assert sorted(file.read().split()) == ["lines", "one", "three", "two"]


def _status_lines(spark, folder, first, last):
    """Made-up log lines, a minute apart."""
    line = F.format_string('10.0.0.1 - - [02/Mar/2026:%02d:%02d:00 +0000] "GET / HTTP/1.1" 200 5 "-" "x"', F.floor(F.col("id") / 60), F.col("id") % 60)
    spark.range(first, last).select(F.col("id").alias("seq"), F.timestamp_seconds("id").alias("arrival_ts"), line.alias("value")).write.parquet(folder)


def test_state_has_few_partitions_and_changes_once_a_batch(spark, tmp_path):
    base, cores = str(tmp_path), spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 5 * cores)
    try:
        for part in range(2):
            _status_lines(spark, f"{base}/in/{part}", 90 * part, 90 * part + 100)
            query = J.hourly_status_stream(spark.readStream.schema(SS.LINE_FILE_SCHEMA).parquet(f"{base}/in/*"), f"{base}/out", f"{base}/ckpt", dedupe=True)
            states = [s for p in query.recentProgress if p["numInputRows"] for s in p["stateOperators"]]
            assert len(states) == 2 and {s["numShufflePartitions"] for s in states} == {2 * cores}
            # Lines read; a second evaluation of the plan would count them again.
            assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [100]
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(5 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r.n for r in J.read_snapshot(spark, f"{base}/out").collect()] == [60, 60, 60, 10]


def test_a_later_version_replaces_its_whole_span_without_a_join(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    ticks = lambda *r: spark.createDataFrame(list(r), "s long, v string").select(F.timestamp_seconds("s").alias("t"), "v")
    read = lambda: sorted((r.t.timestamp(), r.v) for r in ledger.latest_ticks("n", "t").collect())
    ledger.land(ticks((1, "a"), (2, "a")), 0, "n")      # its span was never recorded
    ledger.land(ticks((2, "b"), (3, "b")), 1, "n")
    ledger.land_ticks(ticks((3, "c"), (3, "c2"), (5, "c")), 2, "n", (3, 5), "t")
    ledger.land_ticks(ticks((6, "d")), 3, "n", (5, 6), "t")
    want = [(1, "a"), (2, "b"), (3, "c"), (3, "c2"), (6, "d")]
    assert read() == want
    assert "Join" not in ledger.latest_ticks("n", "t")._jdf.queryExecution().optimizedPlan().toString()
