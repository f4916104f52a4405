"""Jobs over ``edge_lines``: log lines that edge servers ship hours late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.functions.logs import BAD_LINE
from tidewater.operators import windows as W
from tidewater.operators.journeys import funnel
from tidewater.operators.logs import click_rows
from tidewater.operators.windows import distinct_by
from tidewater.sources.tables import read_table

DAY = 86400
LATENESS_LIMITS = (600, 3600, 21600, 86400)
#: A product page, the cart, the checkout.
PURCHASE_STEPS = ("/products/", "/api/v2/cart", "/checkout")


def daily_peak_load(spark: SparkSession, data_dir: str, size: int = W.WINDOW_SECONDS) -> DataFrame:
    """The busiest ``size`` seconds of each day: ``day, peak_lines, peak_end``.

    The load changes only when a second with lines enters or leaves the
    window, so it is a running sum over these changes; the first tick of
    each day is added to them, for days that begin or stay quiet.
    """
    lines = distinct_by(read_table(spark, data_dir, "edge_lines", ["seq", "arrival_ts"]), "seq")
    per_second = lines.groupBy((F.unix_seconds("arrival_ts") + 1).alias("t")).agg(F.count(F.lit(1)).alias("n"))
    first, last = per_second.agg(F.min("t"), F.max("t")).first()
    if first is None:
        return spark.createDataFrame([], "day date, peak_lines bigint, peak_end timestamp")
    days = spark.range(first // DAY, last // DAY + 1).select(
        F.greatest(F.col("id") * DAY, F.lit(first)).alias("t"), F.lit(0).cast("long").alias("n"))
    changes = (per_second.unionByName(per_second.select((F.col("t") + size).alias("t"), (-F.col("n")).alias("n")))
               .where(F.col("t") <= last).unionByName(days).groupBy(F.timestamp_seconds("t").alias("tick")).agg(F.sum("n").alias("n")))
    load = W.running_sums(changes, "tick", ["n"])
    peak = F.max(F.struct(F.col("total_n").alias("load"), (-F.unix_seconds("tick")).alias("before")))
    return (load.groupBy(F.to_date("tick").alias("day")).agg(peak.alias("peak"))
            .select("day", F.col("peak.load").cast("long").alias("peak_lines"),
                    F.timestamp_seconds(-F.col("peak.before")).alias("peak_end")))


def lateness_limit_losses(spark: SparkSession, data_dir: str, limits=LATENESS_LIMITS) -> DataFrame:
    """Lines that a stream would drop under each lateness limit: ``limit_s, lost, lost_share``.

    A line's lateness is the newest arrival among all files landed before its
    own, less its own arrival.
    """
    lines = distinct_by(read_table(spark, data_dir, "edge_lines", ["seq", "arrival_ts", "landed_ts"]), "seq")
    # One row per landing time, so a single ordered window holds few rows.
    landings = lines.groupBy("landed_ts").agg(F.max("arrival_ts").alias("newest"))
    earlier = Window.orderBy("landed_ts").rowsBetween(Window.unboundedPreceding, -1)
    clock = landings.select("landed_ts", F.max("newest").over(earlier).alias("clock"))
    late = F.unix_micros("clock") - F.unix_micros("arrival_ts")
    counts = lines.join(clock, "landed_ts").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(late > limit * 1_000_000).alias(str(limit)) for limit in limits])
    per_limit = F.array(*[F.struct(F.lit(limit).cast("long").alias("limit_s"), F.col(str(limit)).alias("lost"))
                          for limit in limits])
    return counts.select("n", F.inline(per_limit)).select(
        "limit_s", "lost", F.try_divide("lost", "n").alias("lost_share"))


def checkout_funnel(spark: SparkSession, data_dir: str, prefixes=PURCHASE_STEPS) -> DataFrame:
    """Sessions per day that get from a product page to the cart and on to checkout."""
    clicks = click_rows(read_table(spark, data_dir, "edge_lines", ["seq", "arrival_ts", "value"]))
    return funnel(materialize(clicks.where(F.col("ip") != BAD_LINE), "clicks").dropDuplicates(["ip", "batch_time", "seq"]), prefixes)
