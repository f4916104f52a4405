"""Online-learning jobs over ``cluster_lines`` and ``regression_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import work_dir
from tidewater.functions.logs import batch_time
from tidewater.functions.vectors import parse_labeled, parse_vector
from tidewater.operators import ml as M
from tidewater.operators.segments import segments
from tidewater.operators.windows import distinct_by
from tidewater.sources.tables import cluster_lines, regression_lines


def features_of(lines: DataFrame) -> DataFrame:
    """``seq, arrival_ts, features`` for training lines (NULL when unparsable)."""
    return lines.select("seq", "arrival_ts", parse_vector(F.col("value")).alias("features"))


def labeled_of(lines: DataFrame) -> DataFrame:
    """``seq, arrival_ts, role, label, features`` for labelled lines."""
    p = parse_labeled(F.col("value"))
    return lines.select("seq", "arrival_ts", "role", p["label"].alias("label"),
                        p["features"].alias("features"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines of the clustering feed parsed into feature arrays."""
    lines = distinct_by(cluster_lines(spark, data_dir).where(F.col("role") == "train"), "seq")
    return features_of(lines)


def labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression lines parsed into a label and a feature array, role kept."""
    return labeled_of(distinct_by(regression_lines(spark, data_dir), "seq"))


def kmeans_training_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed two-value training points with their batch: ``seq, batch_time, features``."""
    ft = feature_table(spark, data_dir).where(F.size("features") == 2)
    return ft.select("seq", batch_time(F.col("arrival_ts")).alias("batch_time"), "features")


def first_points(points: DataFrame, k: int = M.K) -> list[list[float]]:
    """Features of the first k training points by seq (the default initial centres)."""
    w = Window.orderBy("seq")
    rows = (points.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .orderBy("seq").select("features").collect())
    return [list(r["features"]) for r in rows]


def kmeans_train(spark: SparkSession, data_dir: str, init_centers=None, out_path: str | None = None) -> DataFrame:
    """Five centres updated after each one-second batch of training points."""
    pts = kmeans_training_points(spark, data_dir)
    init = init_centers or first_points(pts)
    return M.kmeans_train(pts, init, out_path or work_dir(spark, "kmeans"))


def kmeans_test_points(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = distinct_by(cluster_lines(spark, data_dir).where(F.col("role") == "test"), "seq")
    lab = labeled_of(lines).where(F.size("features") == 2)
    return lab.select("seq", batch_time(F.col("arrival_ts")).alias("batch_time"), "label", "features")


def kmeans_predict(spark: SparkSession, data_dir: str, init_centers=None) -> DataFrame:
    """Nearest current centre of each test point, with its known label."""
    pts = kmeans_training_points(spark, data_dir)
    init = init_centers or first_points(pts)
    models = M.kmeans_train(pts, init, work_dir(spark, "kmeans"))
    return M.kmeans_predict(kmeans_test_points(spark, data_dir), models, init)


def kmeans_cluster_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predicted cluster: size, majority label and the share carrying it."""
    pred = kmeans_predict(spark, data_dir)
    per = pred.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("cluster").orderBy(F.desc("c"), F.asc("label"))
    tot = Window.partitionBy("cluster")
    ranked = per.select("cluster", "label", "c", F.sum("c").over(tot).alias("n"),
                        F.row_number().over(w).alias("_r"))
    return ranked.where(F.col("_r") == 1).select(
        "cluster", F.col("n").cast("long").alias("n"), F.col("label").alias("majority_label"),
        (F.col("c") / F.col("n")).cast("double").alias("purity"))


def customer_segments(spark: SparkSession, data_dir: str, k: int = M.K, profile_path: str | None = None) -> DataFrame:
    """Customers in ``k`` segments of like income and age: ``seq, income, age, segment``.

    Writes one row per segment with its size, mean income and mean age to
    ``profile_path`` (a fresh folder under the shared checkpoint folder by
    default).
    """
    both = feature_table(spark, data_dir).where(F.size("features") == 2)
    points = both.select("seq", F.col("features")[0].alias("income"), F.col("features")[1].alias("age"))
    finite = F.greatest(F.abs("income"), F.abs("age")) < float("inf")    # NaN is greater than any number
    return segments(points.where(finite), ["income", "age"], k, profile_path or work_dir(spark, "segment-profiles"))


def regression_points(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    lab = labeled_table(spark, data_dir).where((F.col("role") == role) & (F.size("features") == 1))
    return lab.select("seq", batch_time(F.col("arrival_ts")).alias("batch_time"), "label", "features")


def regression_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-started SGD fit of one feature and an intercept, per batch."""
    return M.regression_train(regression_points(spark, data_dir, "train"))


def regression_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test points scored with the model in force at their batch."""
    models = regression_train(spark, data_dir)
    return M.regression_predict(regression_points(spark, data_dir, "test"), models)


def regression_error_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared prediction error per batch of test points."""
    pred = regression_predict(spark, data_dir)
    return pred.groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") - F.col("label")) ** 2).alias("mse"))
