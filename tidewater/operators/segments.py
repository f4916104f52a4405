"""Segments of like points, found with k-means on features of one scale."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import materialize

#: K-means ends in a local optimum; the best of this many starts is kept.
STARTS = 5


def segments(points: DataFrame, features: list[str], k: int, profile_path: str) -> DataFrame:
    """``points`` with ``segment``, numbered from 0 by the mean features.

    Every feature is scaled to mean 0 and deviation 1, so its unit does not
    matter.  With up to ``k`` distinct points each is a segment of its own.
    A profile per segment (``segment, size, mean_<feature>...``) in the
    original units is written to ``profile_path``.
    """
    points = materialize(points, "points")
    named = [f"mean_{c}" for c in features]
    if points.select(features).distinct().limit(k + 1).count() <= k:
        placed = points.withColumn("_found", F.struct(*features))
    else:
        placed = _nearest(points, features, k)
    placed = materialize(placed, "placed")
    profile = placed.groupBy("_found").agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(m) for c, m in zip(features, named)])
    # One row per segment.
    numbered = materialize(profile.withColumn("segment", F.row_number().over(Window.orderBy(*named)) - 1), "profile")
    numbered.select("segment", "size", *named).write.parquet(profile_path)
    return placed.join(numbered.select("_found", "segment"), "_found").select(*points.columns, "segment")


def _nearest(points: DataFrame, features: list[str], k: int) -> DataFrame:
    """``points`` with ``_found``, the nearest centre of the best of several fits."""
    scale = points.agg(*[f(c).alias(f"{name}_{c}") for c in features for name, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    scaled = [F.coalesce(F.try_divide(F.col(c) - scale[f"m_{c}"], F.lit(scale[f"s_{c}"])), F.lit(0.0)).alias(f"_{c}") for c in features]
    table = VectorAssembler(inputCols=[f"_{c}" for c in features], outputCol="_scaled").transform(points.select("*", *scaled))
    fits = [KMeans(k=k, seed=seed, initSteps=5, maxIter=100, tol=1e-6, featuresCol="_scaled", predictionCol="_found").fit(table)
            for seed in range(STARTS)]
    # A fit that lost a segment comes last.
    best = min(fits, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
    return best.transform(table).select(*points.columns, "_found")
