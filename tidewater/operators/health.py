"""Service-health alarm: success and failure counts over a sliding window.

``health_totals`` keeps one row for every tick, empty windows included,
``error_alarm`` decides per tick, and ``alarm_episodes`` merges runs of
alarm ticks.  All run on per-second counts, never on 300 copies of a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.windows import (BLOCK_SECONDS, WINDOW_SECONDS, dense_ticks, keyed_running,
                                         running_sums, sliding_intervals, tick_bounds)

# Alarm settings: more than MIN_VOLUME successes plus failures, and failures
# above THRESHOLD times the successes.
MIN_VOLUME = 100
THRESHOLD = 0.5


def class_seconds(classes: DataFrame) -> DataFrame:
    """Per second: ``batch_time, success, failure`` (Other is ignored).

    ``classes`` holds ``seq, batch_time, status_class``, possibly with copies.
    """
    per_class = (classes.where(F.col("status_class").isin("Success", "Failure"))
                 .groupBy("batch_time", "status_class")
                 .agg(F.count_distinct("seq").alias("n")))
    cls = F.col("status_class")
    return per_class.groupBy("batch_time").agg(
        F.sum(F.when(cls == "Success", F.col("n")).otherwise(0)).alias("success"),
        F.sum(F.when(cls == "Failure", F.col("n")).otherwise(0)).alias("failure"))


def health_totals(spark: SparkSession, classes: DataFrame, bounds: tuple[int, int] | None = None,
                  size: int = WINDOW_SECONDS, block: int = BLOCK_SECONDS) -> DataFrame:
    """One row per tick from the first to the last batch_time of ``classes``.

    success and failure count the rows of the window [t - size + 1, t]; a
    tick whose window holds none gives 0 and 0.  ``bounds`` (first and last
    tick in epoch seconds) may be passed in when the caller can get them
    from a cheaper scan.
    """
    if bounds is None:
        bounds = tick_bounds(classes.select("batch_time"))
    if bounds is None:
        return spark.createDataFrame([], "window_end timestamp, success bigint, failure bigint")
    first, last = bounds
    per_sec = class_seconds(classes)
    iv = sliding_intervals(per_sec, [], ["success", "failure"], size, block)
    iv = iv.where(((F.col("success") > 0) | (F.col("failure") > 0)) & (F.col("lo") <= last))
    counted = (iv.select(F.explode(F.sequence("lo", F.least(F.col("hi"), F.lit(last)))).alias("_t"),
                         "success", "failure")
               .select(F.timestamp_seconds("_t").alias("window_end"), "success", "failure"))
    # The dense tick range is bounded by the length of the span, not by traffic.
    return (dense_ticks(spark, first, last)
            .join(counted, "window_end", "left")
            .select("window_end",
                    F.coalesce("success", F.lit(0)).cast("long").alias("success"),
                    F.coalesce("failure", F.lit(0)).cast("long").alias("failure")))


def error_alarm(totals: DataFrame, min_volume: int = MIN_VOLUME,
                threshold: float = THRESHOLD) -> DataFrame:
    """Verdict per tick: ``insufficient``, ``alarm`` or ``ok``, with the ratio.

    The ratio is failure / success, NULL when there is no success; the
    decision compares ``failure > threshold * success`` so that zero
    successes with enough failures still alarm.
    """
    s, f = F.col("success"), F.col("failure")
    verdict = (F.when(s + f <= min_volume, F.lit("insufficient"))
               .when(f > F.lit(threshold) * s, F.lit("alarm"))
               .otherwise(F.lit("ok")))
    ratio = F.when(s != 0, f.cast("double") / s.cast("double"))
    return totals.select("window_end", "success", "failure", ratio.alias("ratio"),
                         verdict.alias("verdict"))


def verdict_runs(alarm: DataFrame, verdict: str) -> DataFrame:
    """Maximal runs of consecutive ticks with ``verdict``: ``first_tick, last_tick, ticks, peak_failure``.

    A tick starts a run when the tick one second earlier has another verdict
    (an equi-join on the previous second); a running count of starts numbers
    the runs, and each is then one group.
    """
    a = alarm.where(F.col("verdict") == verdict).select(
        F.unix_seconds("window_end").alias("t"), "window_end", "failure")
    prev = a.select((F.col("t") + 1).alias("t"), F.lit(True).alias("goes_on"))
    flagged = a.join(prev, "t", "left").select(
        "t", "window_end", "failure",
        F.when(F.col("goes_on").isNull(), 1).otherwise(0).alias("starts"))
    numbered = running_sums(flagged, "window_end", ["starts"], prefix="run_")
    return (numbered.groupBy("run_starts")
            .agg(F.min("window_end").alias("first_tick"), F.max("window_end").alias("last_tick"),
                 F.count(F.lit(1)).alias("ticks"), F.max("failure").cast("long").alias("peak_failure"))
            .select("first_tick", "last_tick", "ticks", "peak_failure"))


def alarm_episodes(alarm: DataFrame) -> DataFrame:
    """Maximal runs of consecutive alarm ticks."""
    return verdict_runs(alarm, "alarm")


def alarm_recovery(alarm: DataFrame, hold: int = WINDOW_SECONDS) -> DataFrame:
    """When each alarm episode was over for good: ``first_tick, last_tick, recovered_at, recovery_s``.

    ``recovered_at`` is the first tick after the episode from which the
    verdict stays ok for ``hold`` ticks; null if that never happens.
    """
    episodes = alarm_episodes(alarm).select("first_tick", "last_tick", F.col("last_tick").alias("tick"))
    calm = verdict_runs(alarm, "ok").where(F.col("ticks") >= hold).select(F.col("first_tick").alias("tick"), F.lit(True).alias("calm"))
    # Seen backwards in time, the next calm start is the largest one passed so far.
    back = (-F.unix_seconds("tick")).alias("back")
    rows = episodes.unionByName(calm, allowMissingColumns=True).select(
        "first_tick", "last_tick", F.timestamp_seconds(back).alias("turned"), F.when(F.col("calm"), back).alias("calm"))
    found = keyed_running(rows, [], "turned", [("calm", "max", "next_calm", False)])
    recovered = F.timestamp_seconds(-F.col("next_calm"))
    return found.where("first_tick is not null").select(
        "first_tick", "last_tick", recovered.alias("recovered_at"),
        (F.unix_seconds(recovered) - F.unix_seconds("last_tick")).alias("recovery_s"))
