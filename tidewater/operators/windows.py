"""Arrival batches, sliding-window counts, running totals and per-tick top-k.

Sliding windows of 300 s that move every second put each row in 300
windows.  Spark's ``window(ts, "300 seconds", "1 second")`` expands every
row 300 times; the plan here does not.  It works on per-second counts:

1. count rows per key and second (map-side combined, hot keys spread over
   seconds);
2. turn each count into a +n change at its second and a -n change when it
   leaves the window;
3. take a running sum of the changes per key inside fixed time blocks.  A
   block also receives the changes of the window that reaches into it from
   the previous block, so every partition is bounded by block length and
   number of keys, never by traffic;
4. each run of equal running sums is an interval of constant count; only
   intervals with a positive count are expanded to ticks.

So the work is proportional to the output plus twice the per-second counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_SECONDS = 300
BLOCK_SECONDS = 3600


def distinct_by(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key; rows that share the key are copies of each other."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def per_second_counts(df: DataFrame, keys: Sequence[str], id_col: str = "seq",
                      time_col: str = "batch_time") -> DataFrame:
    """Distinct ids per key and second: ``keys..., time_col, n``.

    ``count_distinct`` de-duplicates redelivered rows on the map side and
    shuffles by (key, second, id), so a hot key spreads over its seconds.
    """
    return df.groupBy(*keys, time_col).agg(F.count_distinct(id_col).alias("n"))


def tick_bounds(per_second: DataFrame, time_col: str = "batch_time") -> tuple[int, int] | None:
    """First and last tick, as epoch seconds, or None for no rows."""
    row = per_second.agg(F.min(F.unix_seconds(time_col)).alias("lo"),
                         F.max(F.unix_seconds(time_col)).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def sliding_intervals(per_second: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                      size: int = WINDOW_SECONDS, block: int = BLOCK_SECONDS,
                      time_col: str = "batch_time") -> DataFrame:
    """Intervals of constant window sums: ``keys..., lo, hi, value_cols...``.

    ``lo`` and ``hi`` are epoch seconds of the first and last tick (both
    included) over which the sums of ``value_cols`` over the ticks
    ``[t - size + 1, t]`` stay the same.  Intervals never cross a block
    boundary and may carry zero sums.
    """
    if size > block:
        raise ValueError("the window must not be longer than a block")
    s = F.unix_seconds(time_col)
    first_block = F.floor(s / block)
    last_block = F.floor((s + size - 1) / block)
    changes = F.array(
        F.struct(s.alias("t"), *[F.col(c).cast("long").alias(c) for c in value_cols]),
        F.struct((s + size).alias("t"), *[(-F.col(c)).cast("long").alias(c) for c in value_cols]),
    )
    exploded = (per_second
                .select(*keys, F.explode(F.array_distinct(F.array(first_block, last_block))).alias("blk"),
                        F.explode(changes).alias("c"))
                .select(*keys, "blk", "c.*"))
    # One shuffle by (key, block) serves both the aggregation and the window.
    part = [*keys, "blk"]
    by_tick = (exploded.repartition(*part)
               .groupBy(*part, "t").agg(*[F.sum(c).alias(c) for c in value_cols]))
    w = Window.partitionBy(*part).orderBy("t")
    running = by_tick.select(
        *part, "t",
        F.lead("t").over(w).alias("next_t"),
        *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in value_cols])
    block_lo = F.col("blk") * block
    block_hi = (F.col("blk") + 1) * block - 1
    return (running
            .select(*keys,
                    F.greatest(F.col("t"), block_lo).alias("lo"),
                    F.least(F.coalesce(F.col("next_t") - 1, block_hi), block_hi).alias("hi"),
                    *value_cols)
            .where(F.col("lo") <= F.col("hi")))


def sliding_counts(per_second: DataFrame, keys: Sequence[str], size: int = WINDOW_SECONDS,
                   block: int = BLOCK_SECONDS, time_col: str = "batch_time",
                   last_tick: int | None = None) -> DataFrame:
    """Positive window counts per tick and key: ``window_end, keys..., n``.

    The window at tick t holds the rows with ``time_col`` in [t - size + 1, t].
    Ticks stop at ``last_tick`` (epoch seconds), by default the last second
    that has rows.
    """
    if last_tick is None:
        bounds = tick_bounds(per_second, time_col)
        if bounds is None:
            return per_second.select(F.col(time_col).alias("window_end"), *keys,
                                     F.col("n").cast("long").alias("n")).limit(0)
        last_tick = bounds[1]
    iv = sliding_intervals(per_second, keys, ["n"], size, block, time_col)
    iv = iv.where((F.col("n") > 0) & (F.col("lo") <= last_tick))
    ticks = F.explode(F.sequence(F.col("lo"), F.least(F.col("hi"), F.lit(last_tick))))
    return (iv.select(ticks.alias("_t"), *keys, "n")
            .select(F.timestamp_seconds("_t").alias("window_end"), *keys, "n"))


def minute_floor_bounds(per_second: DataFrame, key: str, k: int, size: int,
                        time_col: str = "batch_time") -> DataFrame | None:
    """Per minute M: a lower bound of the k-th largest window count at every tick of M.

    Every window [t - size + 1, t] with t in [M, M + 59] contains the whole
    minutes M - 60j (j = 1 .. (size - 60) div 60), so a key's hits in those
    minutes never exceed its count at any tick of M.  The k-th largest of
    those sums is therefore at most the k-th largest window count; keys
    whose count is below it cannot be in the top k.  Returns ``m, floor``
    (epoch seconds), one row per minute, or None if the window is too short
    to contain a whole minute.
    """
    spans = (size - 60) // 60
    if spans < 1:
        return None
    s = F.unix_seconds(time_col)
    per_min = (per_second.groupBy(key, (F.floor(s / 60) * 60).alias("m0"))
               .agg(F.sum("n").alias("c")))
    inside = (per_min.select(key, F.explode(F.sequence(F.lit(1), F.lit(spans))).alias("j"), "m0", "c")
              .select(key, (F.col("m0") + F.col("j") * 60).alias("m"), "c")
              .groupBy(key, "m").agg(F.sum("c").alias("lb")))
    w = Window.partitionBy("m").orderBy(F.desc("lb"))
    best = inside.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return best.groupBy("m").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("lb")).otherwise(F.lit(0)).alias("floor"))


def sliding_top_k(per_second: DataFrame, key: str, k: int = 10, size: int = WINDOW_SECONDS,
                  block: int = BLOCK_SECONDS, time_col: str = "batch_time",
                  last_tick: int | None = None) -> DataFrame:
    """The k largest window counts of every tick: ``window_end, rank, key, n``.

    Same result as ranking :func:`sliding_counts`, but intervals are first
    cut at minute boundaries and dropped where their count is below the
    minute's lower bound (:func:`minute_floor_bounds`), so only keys that can
    reach the top k are expanded to ticks.  With many keys per window this
    removes nearly all of the expansion.
    """
    if last_tick is None:
        bounds = tick_bounds(per_second, time_col)
        if bounds is None:
            return top_k_per_tick(sliding_counts(per_second, [key], size, block, time_col), key, k)
        last_tick = bounds[1]
    iv = sliding_intervals(per_second, [key], ["n"], size, block, time_col)
    iv = iv.where((F.col("n") > 0) & (F.col("lo") <= last_tick)).select(
        key, "lo", F.least(F.col("hi"), F.lit(last_tick)).alias("hi"), "n")
    floors = minute_floor_bounds(per_second, key, k, size, time_col)
    if floors is not None:
        chunks = iv.select(key, "lo", "hi", "n", F.explode(F.sequence(
            F.floor(F.col("lo") / 60) * 60, F.floor(F.col("hi") / 60) * 60, F.lit(60))).alias("m"))
        kept = (chunks.join(floors, "m", "left")
                .where(F.col("n") >= F.coalesce(F.col("floor"), F.lit(0)))
                .select(key, F.greatest("lo", "m").alias("lo"), F.least("hi", F.col("m") + 59).alias("hi"), "n"))
    else:
        kept = iv
    ticks = (kept.select(F.explode(F.sequence("lo", "hi")).alias("_t"), key, "n")
             .select(F.timestamp_seconds("_t").alias("window_end"), key, "n"))
    return top_k_per_tick(ticks, key, k)


def dense_ticks(spark, first: int, last: int) -> DataFrame:
    """Every tick from ``first`` to ``last`` epoch seconds, as ``window_end``."""
    return spark.range(first, last + 1).select(F.timestamp_seconds("id").alias("window_end"))


def top_k_per_tick(counts: DataFrame, key: str, k: int = 10, tick_col: str = "window_end",
                   n_col: str = "n") -> DataFrame:
    """The k largest counts of every tick, ties by key in code point order.

    ``row_number() <= k`` becomes a window group limit that Spark also runs
    before the shuffle, so only k rows per tick and partition move.
    """
    w = Window.partitionBy(tick_col).orderBy(F.desc(n_col), F.asc(key))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(tick_col, F.col("rank").cast("int").alias("rank"), key, n_col))


def running_sums(df: DataFrame, order_col: str, value_cols: Sequence[str],
                 block: int = 86400, prefix: str = "total_") -> DataFrame:
    """Cumulative sums of ``value_cols`` in ``order_col`` (timestamp) order.

    ``df`` has one row per ``order_col``.  A two-level scan keeps every
    partition bounded: running sums inside fixed time blocks, plus the sum
    of all earlier blocks, which is a table with one row per block.
    """
    blk = F.floor(F.unix_seconds(order_col) / block)
    base = df.withColumn("_blk", blk)
    w_in = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    inside = base.select("*", *[F.sum(c).over(w_in).alias(f"_in_{c}") for c in value_cols])
    per_block = base.groupBy("_blk").agg(*[F.sum(c).alias(f"_b_{c}") for c in value_cols])
    # One row per block (a day by default): small enough for one partition.
    w_blocks = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "_blk", *[F.coalesce(F.sum(f"_b_{c}").over(w_blocks), F.lit(0)).alias(f"_o_{c}")
                  for c in value_cols])
    out = inside.join(offsets, "_blk")
    return out.select(*df.columns,
                      *[(F.col(f"_in_{c}") + F.col(f"_o_{c}")).cast("long").alias(prefix + c)
                        for c in value_cols])


def with_batch_time(df: DataFrame, ts_col: str = "arrival_ts") -> DataFrame:
    """Add ``batch_time``, the end of the row's one-second arrival bucket."""
    return df.withColumn("batch_time", F.timestamp_seconds(F.unix_seconds(ts_col) + 1))


def seconds(col: str | Column) -> Column:
    """Epoch seconds of a timestamp column."""
    return F.unix_seconds(F.col(col) if isinstance(col, str) else col)


# --- per-key scans in two levels -------------------------------------------------
#
# A window partitioned by a key alone puts all rows of a hot key in one task.
# These scans split each key's rows into fixed time blocks: the window runs
# inside (key, block), and what crosses a block boundary comes from a table
# with one row per (key, block), scanned per key.  No partition holds more
# than one block of one key.

DAY_SECONDS = 86400


def _null_safe_on(left: str, right: str, keys: Sequence[str], extra: Sequence[str] = ()) -> Column:
    """Join condition between aliased sides: null-safe on ``keys``, equal on ``extra``."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    for k in extra:
        cond = cond & (F.col(f"{left}.{k}") == F.col(f"{right}.{k}"))
    return cond


def keyed_previous(df: DataFrame, keys: Sequence[str], time_col: str, cols: Sequence[str],
                   block: int = DAY_SECONDS, prefix: str = "prev_") -> DataFrame:
    """Add, for every row, the ``cols`` of the previous row of the same key by ``time_col``.

    ``time_col`` is a timestamp, unique per key.  Keys may be NULL (a key of
    its own).
    """
    blk = F.floor(F.unix_seconds(time_col) / block)
    base = df.withColumn("_blk", blk)
    w = Window.partitionBy(*keys, "_blk").orderBy(time_col)
    inner = base.select("*", F.row_number().over(w).alias("_rn"),
                        *[F.lag(c).over(w).alias(f"_in_{c}") for c in cols]).alias("i")
    last = base.groupBy(*keys, "_blk").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in cols]), F.col(time_col)).alias("_last"))
    w_blk = Window.partitionBy(*keys).orderBy("_blk")
    carry = last.select(*keys, "_blk", F.lag("_last").over(w_blk).alias("_carry")).alias("c")
    joined = inner.join(carry, _null_safe_on("i", "c", keys, ["_blk"]))
    first = F.col("i._rn") == 1
    return joined.select(
        *[F.col(f"i.{c}").alias(c) for c in df.columns],
        *[F.when(first, F.col("_carry")[c]).otherwise(F.col(f"_in_{c}")).alias(prefix + c) for c in cols])


def keyed_running(df: DataFrame, keys: Sequence[str], time_col: str,
                  specs: Sequence[tuple[str, str, str, bool]], block: int = DAY_SECONDS) -> DataFrame:
    """Add running aggregates per key in ``time_col`` order.

    Each spec is ``(column, "sum" or "max", output name, include current
    row)``; all of them share one pass of windows, block totals and a join.
    """
    aggs = {"sum": F.sum, "max": F.max}
    base = df.withColumn("_blk", F.floor(F.unix_seconds(time_col) / block))
    order = Window.partitionBy(*keys, "_blk").orderBy(time_col)
    inner = base.select("*", *[
        aggs[how](col).over(order.rowsBetween(Window.unboundedPreceding, 0 if cur else -1)).alias(f"_in_{i}")
        for i, (col, how, _, cur) in enumerate(specs)]).alias("i")
    per_blk = base.groupBy(*keys, "_blk").agg(*[
        aggs[how](col).alias(f"_b_{i}") for i, (col, how, _, _) in enumerate(specs)])
    w_blk = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offs = per_blk.select(*keys, "_blk", *[
        aggs[how](f"_b_{i}").over(w_blk).alias(f"_off_{i}") for i, (_, how, _, _) in enumerate(specs)]).alias("o")
    joined = inner.join(offs, _null_safe_on("i", "o", keys, ["_blk"]))
    out = []
    for i, (_, how, name, _) in enumerate(specs):
        a, b = F.col(f"_in_{i}"), F.col(f"_off_{i}")
        value = (F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))) if how == "sum" else F.greatest(a, b)
        out.append(value.alias(name))
    return joined.select(*[F.col(f"i.{c}").alias(c) for c in df.columns], *out)
