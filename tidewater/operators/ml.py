"""Online k-means and SGD linear regression, one model update per batch.

Both models are tiny (k centres, or a weight and an intercept) while the
points are many, so the work is split accordingly:

* Regression: every SGD step of a batch depends on the batch only through
  n, X'X and X'y, so one distributed ``groupBy(batch_time)`` computes five
  sums per batch.  The warm-started descent then runs over one row per batch,
  for all days at once: a day starts from a guessed weight and is repeated if
  the day before ends with another one.
* K-means: the assignment of a batch depends on the centres left by the
  previous batch.  But a point keeps its cluster while no centre moves by more
  than half of what the point is closer to its own centre than to the next.
  So all batches are assigned at once, points with a wide margin are summed,
  and only the others are looked at one by one while the updates run in order.
  Model versions are written to a table in the shared folder.

Test points are scored by joining them to the model version in force at
their batch (the latest training batch at or before it).
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import materialize, ship_by_value
from tidewater.operators.windows import keyed_running

ship_by_value(__name__)

# k-means settings: clusters, decay per batch, and the split threshold
# applied when a cluster's weight falls below it relative to the heaviest.
K = 5
DECAY = 1.0
SPLIT_RATIO = 1e-8
SPLIT_NUDGE = 1e-14
# SGD settings: step size, iterations per batch, tolerance, initial intercept.
STEP = 0.1
ITERATIONS = 50
TOLERANCE = 0.001
INITIAL_INTERCEPT = 1.0
# Points of a day that the k-means updates take one by one; the others come as sums.
SINGLE_POINTS = 100_000

MODEL_SCHEMA = "batch_time timestamp, cluster int, center array<double>, weight double"


# --- k-means -----------------------------------------------------------------

def kmeans_update(centers: np.ndarray, weights: np.ndarray, counts: np.ndarray,
                  sums: np.ndarray, decay: float = DECAY) -> tuple[np.ndarray, np.ndarray]:
    """One batch update from per-cluster counts and coordinate sums."""
    centers = centers.copy()
    weights = weights * decay
    for j in range(len(weights)):
        m = counts[j]
        if m > 0:
            centers[j] = (centers[j] * weights[j] + sums[j]) / (weights[j] + m)
            weights[j] = weights[j] + m
    heavy, light = int(np.argmax(weights)), int(np.argmin(weights))
    if weights[light] < SPLIT_RATIO * weights[heavy]:
        mean = (weights[heavy] + weights[light]) / 2.0
        weights[heavy] = weights[light] = mean
        x = centers[heavy].copy()
        p = SPLIT_NUDGE * np.maximum(np.abs(x), 1.0)
        centers[heavy] = x + p
        centers[light] = x - p
    return centers, weights


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Index of the nearest centre of every point, ties to the lowest index."""
    d = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    return np.argmin(d, axis=1)


def _nearest_center(features, centers, k: int, dim: int):
    """Column form of ``nearest``: smallest (squared distance, index) over k centres."""
    def distance(j):
        return sum(((F.get(features, d) - centers[j][d]) * (F.get(features, d) - centers[j][d])
                    for d in range(dim)), F.lit(0.0))
    return F.array_min(F.array(*[F.struct(distance(j).alias("d"), F.lit(j).alias("cluster"))
                                 for j in range(k)]))["cluster"]


def _center_literal(centers):
    return F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in centers])


def _own_cluster(centers: np.ndarray):
    """Column with the nearest centre of a point, ``j``, and how far centres may move before that can change, ``margin``."""
    k, dim = centers.shape
    distance = lambda c: sum(((F.get("features", d) - float(c[d])) ** 2 for d in range(dim)), F.lit(0.0))
    near = F.array_sort(F.array(*[F.struct(distance(c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centers)]))
    # A little less than half the difference, for the rounding of distances.
    margin = (F.sqrt(near[1]["d"]) * (1 - 1e-9) - F.sqrt(near[0]["d"]) * (1 + 1e-9)) / 2 if k > 1 else F.lit(1e300)
    return F.struct(near[0]["j"].alias("j"), margin.alias("margin"))


def _settle(points: DataFrame, n: int, centers: np.ndarray, weights: np.ndarray, decay: float) -> DataFrame:
    """Model after each batch, ``batch_time, centers, weights``, up to the first one for which the centres moved too far.

    The first batch is always settled.  ``n`` is the number of points.
    """
    k, dim = centers.shape
    one_by_one = points.select("batch_time", F.lit(-1).alias("cluster"), F.lit(1).cast("long").alias("m"), F.col("features").alias("totals"))
    reach = math.inf
    if n > SINGLE_POINTS:
        placed = points.withColumn("own", _own_cluster(centers))
        reach = placed.select(F.percentile_approx("own.margin", SINGLE_POINTS / n / 2, 1000)).first()[0]
        sums = (placed.where(F.col("own.margin") > reach).groupBy("batch_time", F.col("own.j").alias("cluster"))
                .agg(F.count(F.lit(1)).alias("m"), F.array(*[F.sum(F.get("features", d)) for d in range(dim)]).alias("totals")))
        # Equal points of a batch count as one.
        few = placed.where(F.col("own.margin") <= reach).groupBy("batch_time", "features").agg(F.count(F.lit(1)).alias("m"))
        one_by_one = few.select("batch_time", F.lit(-1).alias("cluster"), "m", F.col("features").alias("totals")).unionByName(sums)

    def run(key, pdf):
        c, w, out = centers, weights, []
        pdf = pdf.sort_values("batch_time", kind="stable")
        cluster, m, totals = pdf["cluster"].to_numpy(), pdf["m"].to_numpy(), np.array(pdf["totals"].tolist(), float).reshape(-1, dim)
        times, first = np.unique(pdf["batch_time"].to_numpy(), return_index=True)
        for bt, a, b in zip(times, first, [*first[1:], len(pdf)]):
            if out and np.sqrt(((c - centers) ** 2).sum(axis=1)).max() >= reach:
                break
            single = cluster[a:b] < 0
            own = np.where(single, nearest(totals[a:b], c), cluster[a:b])
            counts, times_over = np.bincount(own, m[a:b], k), np.where(single, m[a:b], 1)
            sums = np.column_stack([np.bincount(own, totals[a:b, d] * times_over, k) for d in range(dim)])
            c, w = kmeans_update(c, w, counts, sums, decay)
            out.append((bt, c.tolist(), w.tolist()))
        return pd.DataFrame(out, columns=["batch_time", "centers", "weights"])

    return one_by_one.groupBy(F.lit(0).alias("_day")).applyInPandas(
        run, "batch_time timestamp, centers array<array<double>>, weights array<double>")


def _train_day(points: DataFrame, n: int, last: object, centers: np.ndarray, weights: np.ndarray, decay: float):
    """Per-batch models of one day of ``n`` points, and the model after its ``last`` batch.

    Centres move less and less as their weights grow, so after a few passes the rest of a day settles at once.
    """
    settled = []
    while True:
        settled.append(materialize(_settle(points, n, centers, weights, decay), "kmeans-pass"))
        end = settled[-1].orderBy(F.desc("batch_time")).first()
        centers, weights = np.array(end["centers"]), np.array(end["weights"])
        if end["batch_time"] == last:
            return settled, centers, weights
        points = points.where(F.col("batch_time") > F.lit(end["batch_time"]))
        n = points.count()


def kmeans_train(train: DataFrame, init_centers: list[list[float]], out_path: str,
                 decay: float = DECAY, init_weights=None) -> DataFrame:
    """Model after every training batch: ``batch_time, cluster, center, weight``.

    ``train`` holds ``batch_time, features`` with the dimension of the
    initial centres, whose weights are 0 unless ``init_weights`` is given
    (to continue from an earlier model).  Versions are written under
    ``out_path``, one folder a day.  Without initial centres or training
    points there is no model, so no row.
    """
    spark = train.sparkSession
    if not len(init_centers):
        return spark.createDataFrame([], MODEL_SCHEMA)
    centers = np.array(init_centers, dtype=float)
    weights = np.zeros(len(centers)) if init_weights is None else np.array(init_weights, dtype=float)
    # Written once in time order, so that a pass reads only its own batches;
    # the hash lets a batch with very many points span several files.
    pts = materialize(train.where(F.size("features") == centers.shape[1]).select("batch_time", "features")
                      .repartitionByRange("batch_time", F.xxhash64("features"))
                      .sortWithinPartitions("batch_time"), "kmeans-points")
    day = F.floor(F.unix_seconds("batch_time") / 86400)
    days = (pts.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"), F.max("batch_time").alias("last"))
            .orderBy("day").collect())
    for number, n, last in days:
        of_day = pts.where((F.col("batch_time") >= F.timestamp_seconds(F.lit(number * 86400)))
                           & (F.col("batch_time") < F.timestamp_seconds(F.lit((number + 1) * 86400))))
        settled, centers, weights = _train_day(of_day, n, last, centers, weights, decay)
        models = reduce(DataFrame.unionByName, settled)
        (models.select("batch_time", F.posexplode(F.arrays_zip("centers", "weights")).alias("cluster", "_m"))
         .select("batch_time", "cluster", F.col("_m.centers").alias("center"), F.col("_m.weights").alias("weight"))
         .coalesce(1).write.mode("errorifexists").parquet(f"{out_path}/day-{number}"))
    if not days:
        return spark.createDataFrame([], MODEL_SCHEMA)
    return spark.read.schema(MODEL_SCHEMA).parquet(*[f"{out_path}/day-{number}" for number, *_ in days])


def model_at(times: DataFrame, versions: DataFrame) -> DataFrame:
    """For each distinct ``batch_time`` of ``times``, the latest version time at or before it.

    Returns ``batch_time, version`` with NULL version when no model exists yet; a training batch at the same second
    comes first.  The search runs in ranges of a day, each of which is given the last version of the days before.
    """
    when = lambda df, version, asked: df.select("batch_time", version.alias("_v"), F.lit(asked).alias("_asked"))
    both = (when(times, F.lit(None).cast("timestamp"), True).unionByName(when(versions, F.col("batch_time"), False))
            .groupBy("batch_time").agg(F.max("_v").alias("_v"), F.max("_asked").alias("_asked")))
    return (keyed_running(both, [], "batch_time", [("_v", "max", "version", True)])
            .where("_asked").select("batch_time", "version"))


def kmeans_predict(test: DataFrame, models: DataFrame, init_centers: list[list[float]]) -> DataFrame:
    """Nearest centre of each test point under the model in force at its batch.

    ``test`` holds ``seq, batch_time, label, features``.  Returns ``seq,
    batch_time, label, cluster`` with the label truncated to an integer.
    """
    if not len(init_centers):
        return test.sparkSession.createDataFrame([], "seq long, batch_time timestamp, label int, cluster int")
    k, dim = len(init_centers), len(init_centers[0])
    versions = models.groupBy("batch_time").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cluster", "center"))), lambda s: s["center"])
        .alias("centers"))
    mapping = model_at(test, versions)
    pts = test.where(F.size("features") == dim)
    joined = (pts.join(mapping, "batch_time", "left")
              .join(versions.withColumnRenamed("batch_time", "version"), "version", "left"))
    joined = joined.withColumn("centers", F.coalesce(F.col("centers"), _center_literal(init_centers)))
    return joined.select("seq", "batch_time", F.col("label").cast("int").alias("label"),
                         _nearest_center(F.col("features"), F.col("centers"), k, dim).alias("cluster"))


# --- regression ----------------------------------------------------------------

def batch_moments(train: DataFrame) -> DataFrame:
    """Per batch: ``batch_time, n, sx, sxx, sy, sxy`` of one-feature points."""
    x = F.get("features", 0)
    y = F.col("label")
    return (train.where(F.size("features") == 1)
            .groupBy("batch_time")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"),
                 F.sum(y).alias("sy"), F.sum(x * y).alias("sxy")))


def sgd_batch(w: float, n: float, sx: float, sxx: float, sy: float, sxy: float,
              step: float = STEP, iterations: int = ITERATIONS, tol: float = TOLERANCE,
              intercept: float = INITIAL_INTERCEPT) -> tuple[float, float]:
    """Full-batch gradient descent on one batch, from weight ``w`` and a fresh intercept."""
    theta = np.array([w, intercept])
    xtx = np.array([[sxx, sx], [sx, n]])
    xty = np.array([sxy, sy])
    for i in range(1, iterations + 1):
        new = theta - (step / math.sqrt(i)) * (xtx @ theta - xty) / n
        done = i >= 2 and np.linalg.norm(new - theta) < tol * max(np.linalg.norm(new), 1.0)
        theta = new
        if done:
            break
    return float(theta[0]), float(theta[1])


def regression_train(train: DataFrame, step: float = STEP, iterations: int = ITERATIONS,
                     tol: float = TOLERANCE, start_weight: float = 0.0) -> DataFrame:
    """Model after every non-empty training batch: ``batch_time, weight, intercept``.

    The descent is sequential over batches but reads only the five sums of
    each, and every batch forgets part of the weight it starts from.  So all
    days run at once from the same guess, and a day is repeated only if the
    day before ends with another weight than it started from.  The result is
    that of taking batch after batch.  ``start_weight`` continues from an
    earlier model.
    """
    moments = materialize(batch_moments(train).withColumn("day", F.floor(F.unix_seconds("batch_time") / 86400)), "moments")
    days = [r["day"] for r in moments.select("day").distinct().orderBy("day").collect()]
    start = dict.fromkeys(days, start_weight)

    def descend(key, pdf):
        pdf = pdf.sort_values("batch_time")
        w, rows = start[key[0]], []
        for r in pdf.itertuples(index=False):
            w, b = sgd_batch(w, r.n, r.sx, r.sxx, r.sy, r.sxy, step, iterations, tol)
            rows.append((r.day, r.batch_time, w, b))
        return pd.DataFrame(rows, columns=["day", "batch_time", "weight", "intercept"])

    schema, models, again = "day long, batch_time timestamp, weight double, intercept double", None, days
    while again or models is None:
        fresh = moments.where(F.col("day").isin(again)).groupBy("day").applyInPandas(descend, schema)
        if len(days) > 1:      # else there is no day to hand a weight to
            fresh = materialize(fresh, "regression-pass")
        models = fresh if models is None else models.where(~F.col("day").isin(again)).unionByName(fresh)
        ends = dict(models.groupBy("day").agg(F.max_by("weight", "batch_time")).collect()) if len(days) > 1 else {}
        begin = dict(zip(days, [start_weight, *(ends.get(day) for day in days)]))
        again = [day for day in days[1:] if begin[day] != start[day]]
        start = {**start, **begin}
    return models.drop("day")


def regression_predict(test: DataFrame, models: DataFrame) -> DataFrame:
    """``seq, batch_time, label, prediction`` under the model in force at each batch.

    Before the first training batch the weight and intercept are 0.
    """
    pts = test.where(F.size("features") == 1)
    mapping = model_at(pts, models)
    m = models.select(F.col("batch_time").alias("version"), "weight", "intercept")
    joined = pts.join(mapping, "batch_time", "left").join(m, "version", "left")
    pred = (F.coalesce("weight", F.lit(0.0)) * F.get("features", 0) + F.coalesce("intercept", F.lit(0.0)))
    return joined.select("seq", "batch_time", "label", pred.alias("prediction"))
