"""Sliding top keys from sketches stay within their error, whatever the number of keys and the gaps in the log."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.operators.heavy_hitters import approx_sliding_top_k

ROWS = "seq long, t long, url string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, ROWS).select("seq", F.timestamp_seconds("t").alias("batch_time"), "url")


@pytest.mark.parametrize("keys, error", [(5, 0.01), (3000, 0.05)])
def test_every_tick_is_within_the_error(spark, keys, error):
    """Made-up requests: few keys are counted exactly, thousands only as well as the sketch can."""
    rng, size, k = random.Random(7), 20, 3
    seconds = [s for s in range(1000, 1130) if s % 40 > 3] + [1190]
    rows = [(seq, rng.choice(seconds), f"/{int(keys * rng.random() ** 4)}") for seq in range(20_000)]
    got: dict[int, list] = {}
    found = approx_sliding_top_k(_rows(spark, rows + rows[:500]), "url", k, size, error, last_tick=1195)
    for r in found.select(F.unix_seconds("window_end").alias("t"), "rank", "url", "n").orderBy("t", "rank").collect():
        got.setdefault(r.t, []).append((r["rank"], r.url, r.n))
    last = 0
    for tick in range(1000, 1196):
        true = Counter(url for _, t, url in rows if tick - size < t <= tick)
        slack = error * sum(true.values()) if keys > 5 else 0
        top = got.pop(tick, [])
        best = sorted(((url, n) for _, url, n in top), key=lambda x: (-x[1], x[0]))
        assert top == [(i + 1, *found) for i, found in enumerate(best)] and len(top) <= k
        assert keys > 5 or dict(best) == dict(sorted(true.items(), key=lambda x: (-x[1], x[0]))[:k])
        assert all(true[url] <= n <= true[url] + slack for _, url, n in top)
        kth = sorted(true.values(), reverse=True)[k - 1] if len(true) >= k else 0
        assert all(true[url] >= kth - slack for _, url, _ in top)
        assert {u for u, n in true.items() if n > kth + slack} <= {u for _, u, _ in top}
        last = max(last, len(true))
    assert not got and last > 3


def test_no_rows_and_missing_keys_give_nothing(spark):
    assert approx_sliding_top_k(_rows(spark, []), "url").collect() == []
    assert approx_sliding_top_k(_rows(spark, [(1, 5, None)]), "url").collect() == []
