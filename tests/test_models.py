"""Model updates: the documented small cases and brute force on stored tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators import ml as M
from tidewater.plans import ml as plans


def test_kmeans_update_with_split():
    centers = np.array([[0.0, 0.0], [10.0, 10.0], [99.0, 99.0]])
    pts = np.array([[1.0, 1.0], [5.0, 5.0], [9.0, 11.0]])
    idx = M.nearest(pts, centers)
    counts = np.bincount(idx, minlength=3)
    sums = np.zeros((3, 2))
    np.add.at(sums, idx, pts)
    c, w = M.kmeans_update(centers, np.zeros(3), counts, sums)
    assert list(w) == [1.0, 1.0, 1.0]
    assert np.allclose(c[1], [9.0, 11.0])
    assert c[0][0] == 3.0 + 3e-14 and c[2][0] == 3.0 - 3e-14


def test_sgd_batch_on_four_points():
    xs = [-1.0, -0.5, 0.25, 1.0]
    ys = [0.6 * x + 0.2 for x in xs]
    w, b = M.sgd_batch(0.0, len(xs), sum(xs), sum(x * x for x in xs), sum(ys),
                       sum(x * y for x, y in zip(xs, ys)))
    assert round(w, 6) == 0.338307 and round(b, 6) == 0.401251


def _brute_kmeans(points_by_batch, init):
    c = np.array(init, dtype=float)
    w = np.zeros(len(init))
    out = {}
    for bt in sorted(points_by_batch):
        pts = np.array(points_by_batch[bt], dtype=float)
        counts = np.zeros(len(c))
        sums = np.zeros_like(c)
        for p in pts:
            j = min(range(len(c)), key=lambda i: (sum((p - c[i]) ** 2), i))
            counts[j] += 1
            sums[j] += p
        c, w = M.kmeans_update(c, w, counts, sums)
        out[bt] = (c.copy(), w.copy())
    return out


@pytest.mark.parametrize("single", [M.SINGLE_POINTS, 300])      # all points one by one, or most of them as sums
def test_kmeans_equals_a_plain_loop(spark, mid_dir, tmp_path, monkeypatch, single):
    monkeypatch.setattr(M, "SINGLE_POINTS", single)
    pts = plans.kmeans_training_points(spark, mid_dir)
    init = plans.first_points(pts)
    rows = pts.collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch_time"], []).append(list(r["features"]))
    want = _brute_kmeans(by_batch, init)
    got = M.kmeans_train(pts, init, str(tmp_path / "models")).collect()
    assert len(got) == len(want) * len(init)
    for r in got:
        c, w = want[r["batch_time"]]
        assert np.allclose(r["center"], c[r["cluster"]], rtol=1e-9, atol=1e-9)
        assert math.isclose(r["weight"], w[r["cluster"]])


def test_kmeans_goes_on_over_days_and_a_crowded_second(spark, tmp_path):
    """Made-up points: the second day starts from the first day's centres."""
    rng = np.random.default_rng(5)
    start = 1_772_409_590    # ten seconds before midnight
    by_batch = {start + i: rng.normal([i % 3 * 8.0, 0.0], 3.0, (400 if i == 12 else 3, 2)).tolist() for i in range(40)}
    init = [[0.0, 0.0], [1.0, 1.0], [20.0, 0.0]]
    pts = spark.createDataFrame([(t, p) for t, ps in by_batch.items() for p in ps], "t long, features array<double>")
    got = M.kmeans_train(pts.select(F.timestamp_seconds("t").alias("batch_time"), "features"), init,
                         str(tmp_path / "models")).withColumn("t", F.unix_seconds("batch_time")).collect()
    want = _brute_kmeans(by_batch, init)
    assert len(got) == 40 * 3
    for r in got:
        c, w = want[r["t"]]
        assert np.allclose(r["center"], c[r["cluster"]]) and math.isclose(r["weight"], w[r["cluster"]])


def test_kmeans_without_training_points(spark, tmp_path):
    none = spark.createDataFrame([], "batch_time timestamp, features array<double>")
    assert M.kmeans_train(none, [], str(tmp_path / "a")).count() == 0
    assert M.kmeans_train(none, [[0.0, 0.0]], str(tmp_path / "b")).count() == 0


def test_regression_equals_per_point_gradient_descent(spark, mid_dir):
    train = plans.regression_points(spark, mid_dir, "train")
    got = {r["batch_time"]: (r["weight"], r["intercept"]) for r in M.regression_train(train).collect()}
    rows = train.select("batch_time", "label", F.get("features", 0).alias("x")).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch_time"], []).append((r["x"], r["label"]))
    w = 0.0
    for bt in sorted(by_batch):
        theta = np.array([w, 1.0])
        pts = by_batch[bt]
        for i in range(1, 51):
            grad = sum((theta[0] * x + theta[1] - y) * np.array([x, 1.0]) for x, y in pts) / len(pts)
            new = theta - 0.1 / math.sqrt(i) * grad
            stop = i >= 2 and np.linalg.norm(new - theta) < 0.001 * max(np.linalg.norm(new), 1.0)
            theta = new
            if stop:
                break
        w = theta[0]
        assert math.isclose(got[bt][0], theta[0], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[bt][1], theta[1], rel_tol=1e-9, abs_tol=1e-12)


def test_regression_over_days_equals_one_long_descent(spark):
    """Made-up points whose relation changes from day to day, with days of a single batch."""
    rng = np.random.default_rng(3)
    seconds = [0, 1, 2, 86_400, 172_800, 172_801, *range(432_000, 432_060)]
    rows = [(t, float(x), float(x * (1 + t // 86_400) + rng.normal())) for t in seconds for x in rng.uniform(-1, 1, 4)]
    train = spark.createDataFrame(rows, "t long, x double, label double").select(
        F.timestamp_seconds("t").alias("batch_time"), "label", F.array("x").alias("features"))
    got = M.regression_train(train, start_weight=5.0).select(F.unix_seconds("batch_time").alias("t"), "weight", "intercept")
    moments = M.batch_moments(train).orderBy("batch_time").collect()
    weight, want = 5.0, []
    for t, m in zip(seconds, moments):
        weight, intercept = M.sgd_batch(weight, *m[1:])
        want.append((t, weight, intercept))
    assert np.allclose(sorted(map(tuple, got.collect())), want, rtol=1e-12)


def test_predictions_use_the_model_of_their_second(spark, mid_dir):
    pred = plans.regression_predict(spark, mid_dir).collect()
    models = sorted((r["batch_time"], r["weight"], r["intercept"])
                    for r in plans.regression_train(spark, mid_dir).collect())
    test = {r["seq"]: r for r in plans.regression_points(spark, mid_dir, "test").collect()}
    for p in pred:
        usable = [m for m in models if m[0] <= p["batch_time"]]
        w, b = (usable[-1][1], usable[-1][2]) if usable else (0.0, 0.0)
        assert math.isclose(p["prediction"], w * test[p["seq"]]["features"][0] + b, abs_tol=1e-12)
