"""Most frequent keys of a sliding window in bounded memory, from mergeable summaries.

Every second of rows becomes one frequent-item sketch, built before the
shuffle, whose size does not depend on the traffic or on the number of keys.
Time is cut into blocks as long as the window.  A window then consists of the
end of one block and the beginning of the next, so running merges of each
block, forwards and backwards, give every tick its answer from two sketches
instead of one per second.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.windows import WINDOW_SECONDS, distinct_by


def items_to_track(error: float) -> int:
    """Sketch capacity that finds every key which leads by ``error`` times the rows of the window.

    A frequent-item sketch with a hash map of m places is off by at most 3.5 / m of its rows, merged or not, and
    fills three quarters of the map.  It names only keys that it is sure of, so half of the error must suffice.
    """
    return math.ceil(0.75 * 3.5 / (error / 2))


def approx_sliding_top_k(rows: DataFrame, key: str, k: int = 10, size: int = WINDOW_SECONDS, error: float = 0.01,
                         last_tick: int | None = None) -> DataFrame:
    """About the ``k`` most frequent keys of the last ``size`` seconds at every tick: ``window_end, rank, key, n``.

    ``rows`` holds ``seq, batch_time, key``; copies of a seq count once and a missing key is no key.  With W rows in
    the window, a count is never too low and at most ``error`` * W too high, and no key is missing that has more than
    ``error`` * W rows above the k-th.  Up to about 500 keys (at 1 %) are counted exactly.  Where many keys are
    about as rare, a tick may name fewer than ``k``.  Ticks after ``last_tick`` (epoch seconds) are left out; by
    default they end when the last window is empty.
    """
    tracked = F.lit(items_to_track(error))
    panes = (distinct_by(rows.where(F.col(key).isNotNull()), "seq").groupBy(F.unix_seconds("batch_time").alias("s"))
             .agg(F.call_function("approx_top_k_accumulate", key, tracked).alias("sketch")))
    block = F.floor(F.col("s") / size)
    # A second belongs to the beginning of windows that end in the next block, and to the end of those of its own.
    sides = F.explode(F.array(F.struct(block.alias("block"), F.col("s").alias("pos")),
                              F.struct((block + 1).alias("block"), (-F.col("s")).alias("pos"))))
    order = Window.partitionBy("block", F.col("pos") < 0).orderBy("pos")
    merged = (panes.select("s", "sketch", sides.alias("side")).select("s", "sketch", "side.*").repartition("block")
              .select("block", "s", (F.col("pos") < 0).alias("backwards"), F.lead("s").over(order).alias("next"),
                      F.call_function("approx_top_k_combine", "sketch", tracked).over(order).alias("sketch")))
    start = F.col("block") * size
    first = F.when(F.col("backwards"), F.coalesce(F.col("next") + size, start)).otherwise(F.col("s"))
    last = F.when(F.col("backwards"), F.col("s") + size - 1).otherwise(F.coalesce(F.col("next"), start + size) - 1)
    if last_tick is not None:
        last = F.least(last, F.lit(last_tick))
    # The whole of the block before is no part of any window that ends in this block.
    first = F.when(F.col("backwards"), F.greatest(first, start)).otherwise(first)
    ticks = (merged.select("block", first.alias("first"), last.alias("last"), "sketch").where("first <= last")
             .select("block", F.explode(F.sequence("first", "last")).alias("tick"), "sketch")
             .groupBy("block", "tick").agg(F.call_function("approx_top_k_combine", "sketch", tracked).alias("sketch")))
    ticks = ticks.select("tick", F.call_function("approx_top_k_estimate", "sketch", tracked).alias("found"))
    # The keys come by falling count.  Those that tie with the k-th are kept, so that ties are cut by name.
    kth = F.coalesce(F.get("found", F.lit(k - 1))["count"], F.lit(0))
    best = F.transform(F.filter("found", lambda f: f["count"] >= kth),
                       lambda f: F.struct((-f["count"]).alias("less"), f["item"].alias("item")))
    ranked = F.slice(F.sort_array(best), 1, k)
    return (ticks.select(F.timestamp_seconds("tick").alias("window_end"), F.posexplode(ranked).alias("at", "found"))
            .select("window_end", (F.col("at") + 1).cast("int").alias("rank"), F.col("found.item").alias(key),
                    (-F.col("found.less")).alias("n")))
