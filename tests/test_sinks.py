"""Round trips through the writers: archives, quarantine and keyed upsert."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.operators.logs import access_log_table
from tidewater.operators.sinks import archive_batches, read_upserted, upsert_new_keys, write_quarantine
from tidewater.plans.posts import distinct_posts
from tidewater.sources.tables import read_table


def _lines_by_folder(root):
    out = {}
    for folder in glob.glob(os.path.join(root, "Tweets_*")):
        ms = int(os.path.basename(folder).split("_", 1)[1])
        lines = []
        for f in glob.glob(os.path.join(folder, "*")):
            with open(f, encoding="utf-8") as fh:
                lines.extend(fh.read().split("\n")[:-1])
        out[ms] = Counter(lines)
    return out


def test_archive_round_trip(spark, small_dir, tmp_path):
    posts = distinct_posts(spark, small_dir)
    want = {}
    for r in posts.select(F.unix_millis("batch_time").alias("ms"), "text").collect():
        want.setdefault(r["ms"], Counter()).update(r["text"].split("\n"))
    for files, name in ((1, "merged"), (None, "parts")):
        root = str(tmp_path / name)
        counts = {r["batch_ms"]: r["n"] for r in archive_batches(posts, root, files).collect()}
        assert sum(counts.values()) == posts.count()
        assert _lines_by_folder(root) == want
        if files == 1:
            assert all(len(os.listdir(d)) == 1 for d in glob.glob(os.path.join(root, "Tweets_*")))
    # A rerun keeps the folders as they are.
    archive_batches(posts, str(tmp_path / "merged"), 1)
    assert _lines_by_folder(str(tmp_path / "merged")) == want


def test_a_failed_archive_leaves_no_text(spark, tmp_path):
    posts = spark.sql("select timestamp_seconds(id) batch_time, if(id = 99, raise_error('broken'), 'x') text from range(100)")
    with pytest.raises(Exception, match="broken"):
        archive_batches(posts, str(tmp_path))
    assert os.listdir(tmp_path) == []


def test_quarantine_splits_every_seq_once(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "access_lines")
    good, bad = write_quarantine(lines, str(tmp_path))
    g = spark.read.parquet(good).select("seq")
    b = spark.read.parquet(bad).select("seq")
    assert g.count() + b.count() == lines.select("seq").distinct().count()
    assert g.join(b, "seq").count() == 0
    assert g.count() == g.distinct().count() and b.count() == b.distinct().count()


def test_a_second_load_joins_the_first(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "access_lines")
    write_quarantine(lines.where("seq % 2 = 0"), str(tmp_path))
    paths = write_quarantine(lines, str(tmp_path))
    seqs = [r.seq for path in paths for r in spark.read.parquet(path).select("seq").collect()]
    assert sorted(seqs) == sorted(r.seq for r in lines.select("seq").distinct().collect())


def test_an_archived_second_is_replaced(spark, tmp_path):
    posts = spark.sql("select timestamp'2026-03-02' batch_time, explode(array('a', 'b')) text")
    archive_batches(posts.where("text = 'a'"), str(tmp_path))
    archive_batches(posts, str(tmp_path))
    assert list(_lines_by_folder(str(tmp_path)).values()) == [Counter(["a", "b"])]


def test_upsert_after_a_first_merge_that_broke_off(spark, tmp_path):
    (tmp_path / "table" / "_merge-broken").mkdir(parents=True)
    rows = spark.range(3).withColumnRenamed("id", "seq")
    assert upsert_new_keys(rows, str(tmp_path / "table")) == 3
    assert upsert_new_keys(rows, str(tmp_path / "table")) == 0


def test_upsert_inserts_new_keys_only(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "access_lines").select("seq", "arrival_ts", "value")
    target = str(tmp_path / "table")
    first = lines.where(F.col("seq") % 2 == 0)
    assert upsert_new_keys(access_log_table(first), target) > 0
    assert upsert_new_keys(access_log_table(first), target) == 0
    upsert_new_keys(access_log_table(lines), target)
    merged = read_upserted(spark, target)
    assert merged.count() == lines.select("seq").distinct().count() == merged.select("seq").distinct().count()
