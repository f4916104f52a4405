"""Train-then-predict streams for online k-means and regression.

Training and test lines travel in one stream, so a test point is always
scored with the model trained up to and including its own second.  Each
micro-batch lands its parsed rows; from the earliest second it touches, the
model is retrained (starting from the published version just before that
second) and the test points from that second on are scored again.  One
model version per second is published, so a restarted query resumes from
the last model instead of training from scratch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import work_dir
from tidewater.functions.vectors import parse_labeled, parse_vector
from tidewater.operators import ml as M
from tidewater.operators.windows import tick_bounds
from tidewater.streaming.jobs import run_stream
from tidewater.streaming.ledger import Ledger



def point_rows(lines: DataFrame, train_form: str = "vector") -> DataFrame:
    """Stateless parse of ``seq, arrival_ts, role, value`` lines.

    Training lines are plain vectors (``train_form="vector"``) or labelled
    points (``"labeled"``); test lines are labelled points.  Lines that do
    not parse are dropped.
    """
    lab = parse_labeled(F.col("value"))
    train_features = parse_vector(F.col("value")) if train_form == "vector" else lab["features"]
    is_train = F.col("role") == "train"
    rows = lines.select(
        "seq", F.timestamp_seconds(F.unix_seconds("arrival_ts") + 1).alias("batch_time"), "role",
        F.when(is_train, lab["label"] if train_form != "vector" else F.lit(None).cast("double"))
        .otherwise(lab["label"]).alias("label"),
        F.when(is_train, train_features).otherwise(lab["features"]).alias("features"))
    return rows.where(F.col("features").isNotNull())


def _first_points(train: DataFrame, k: int) -> list[list[float]]:
    w = Window.orderBy("seq")
    rows = (train.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .orderBy("seq").collect())
    return [list(r["features"]) for r in rows]


def kmeans_sink(root: str, init_centers: list[list[float]] | None = None, k: int = M.K, dim: int = 2):
    """``foreachBatch`` function for the k-means stream."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = Ledger(spark, root)
        span = tick_bounds(batch.select("batch_time"))
        if span is None:
            return
        ledger.land_rows(batch, batch_id)
        init = init_centers or _first_points(
            ledger.read("rows").where((F.col("role") == "train") & (F.size("features") == dim)).dropDuplicates(["seq"]), k)
        if len(init) < k:
            return
        lo = span[0]
        previous = ledger.latest("init", "key", schema="key int, centers array<array<double>>").collect()
        if not previous or [list(c) for c in previous[0]["centers"]] != init:
            lo = 0
        models = ledger.latest("models", ["batch_time", "cluster"], schema=M.MODEL_SCHEMA) if lo else None
        start_c, start_w = np.array(init, dtype=float), np.zeros(len(init))
        if models is not None:
            before = models.where(F.unix_seconds("batch_time") < lo)
            last = before.agg(F.max("batch_time")).first()[0]
            if last is not None:
                got = before.where(F.col("batch_time") == F.lit(last)).orderBy("cluster").collect()
                start_c = np.array([r["center"] for r in got], dtype=float)
                start_w = np.array([r["weight"] for r in got], dtype=float)
        # Copies of a row share its second, so filtering before de-duplication
        # keeps the scan to the seconds that can change.
        recent = ledger.rows_between(lo).drop("batch").dropDuplicates(["seq"])
        train = recent.where((F.col("role") == "train") & (F.size("features") == dim))
        fresh = M.kmeans_train(train.select("batch_time", "features"),
                               start_c.tolist(), work_dir(spark, "kmeans-stream"), init_weights=start_w)
        ledger.land(fresh, batch_id, "models")
        all_models = ledger.latest("models", ["batch_time", "cluster"], schema=M.MODEL_SCHEMA)
        test = recent.where((F.col("role") == "test") & (F.size("features") == dim))
        ledger.land(M.kmeans_predict(test, all_models, init), batch_id, "predictions")
        if lo == 0:
            # Last, so that a replay after a crash trains from the start again.
            ledger.land(spark.createDataFrame([(0, init)], "key int, centers array<array<double>>"),
                        batch_id, "init")
    return handle


def regression_sink(root: str):
    """``foreachBatch`` function for the regression stream."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = Ledger(spark, root)
        span = tick_bounds(batch.select("batch_time"))
        if span is None:
            return
        ledger.land_rows(batch, batch_id)
        lo = span[0]
        rows = ledger.rows_between(lo).drop("batch").dropDuplicates(["seq"])
        models = ledger.latest("models", "batch_time",
                               schema="batch_time timestamp, weight double, intercept double")
        before = models.where(F.unix_seconds("batch_time") < lo)
        last = before.orderBy(F.desc("batch_time")).limit(1).collect()
        w0 = last[0]["weight"] if last else 0.0
        train = rows.where(F.col("role") == "train")
        ledger.land(M.regression_train(train, start_weight=w0), batch_id, "models")
        all_models = ledger.latest("models", "batch_time",
                                   schema="batch_time timestamp, weight double, intercept double")
        test = rows.where(F.col("role") == "test")
        ledger.land(M.regression_predict(test, all_models), batch_id, "predictions")
    return handle


def kmeans_stream(lines: DataFrame, root: str, checkpoint: str, init_centers=None, trigger: str | None = None):
    """Stream: train five centres per second and assign test points to them."""
    return run_stream(point_rows(lines, "vector").writeStream
                      .option("checkpointLocation", checkpoint)
                      .foreachBatch(kmeans_sink(root, init_centers)), trigger)


def regression_stream(lines: DataFrame, root: str, checkpoint: str, trigger: str | None = None):
    """Stream: warm-started SGD per second and scores of the test points."""
    return run_stream(point_rows(lines, "labeled").writeStream
                      .option("checkpointLocation", checkpoint)
                      .foreachBatch(regression_sink(root)), trigger)


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).latest("predictions", "seq")
