"""Sliding counts from running state equal the batch jobs, across restarts and silent stretches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.operators import windows as W
from tidewater.streaming import keyed_counts as K
from tidewater.streaming.ledger import Ledger

from compare import spark_rows


@pytest.mark.parametrize("quiet", [0, 200, 5000])
def test_live_counts_equal_the_batch(spark, tmp_path, quiet):
    """Made-up requests in three runs, with ``quiet`` seconds between them."""
    rows = [(1000 * run + k, 10_000 + run * (400 + quiet) + k * k % 400, f"/{k % 9 % 5}") for run in range(3) for k in range(150)]
    rows += rows[:20]
    whole = spark.createDataFrame(rows, "seq long, t long, url string").select("seq", F.timestamp_seconds("t").alias("batch_time"), "url")
    top = lambda counts, last: W.sliding_top_k(counts, "url", 3, last_tick=last)
    for run in range(3):
        part = whole.where(F.floor(F.col("seq") / 1000) == run)
        part.coalesce(1).write.parquet(f"{tmp_path}/in/{run}")
        stream = spark.readStream.schema(whole.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
        K.live_counts_stream(stream, "url", top, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    got = Ledger(spark, f"{tmp_path}/out").read("ticks").select("window_end", "rank", "url", "n")
    assert sorted(spark_rows(got)[1]) == sorted(spark_rows(W.sliding_top_k(W.per_second_counts(whole, ["url"]), "url", 3))[1])
