"""Post-feed streams: per-second previews, running length totals and capped archive.

All three keep a per-second table in a ledger: when a micro-batch touches
some seconds, those seconds are recomputed from the landed posts (so a
redelivered post counts once) and running totals are recomputed from the
earliest touched second, starting from the totals already published for
the second before it.  Nothing is recounted from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import utf16_length
from tidewater.operators import windows as W
from tidewater.operators.sinks import archive_batches, path_exists
from tidewater.plans.posts import preview
from tidewater.streaming.jobs import run_stream, second_sink
from tidewater.streaming.ledger import Ledger

POST_ROWS = "post_id bigint, batch_time timestamp, text string"
STATS = "batch_time timestamp, n bigint, chars bigint"
TOTALS = "batch_time timestamp, total_posts bigint, total_chars bigint, avg_length bigint"


def post_rows(posts: DataFrame) -> DataFrame:
    """Stateless part: ``post_id, batch_time, text``."""
    return posts.select("post_id", F.timestamp_seconds(F.unix_seconds("arrival_ts") + 1).alias("batch_time"),
                        "text")


def preview_stream(posts: DataFrame, root: str, checkpoint: str, n: int = 10, trigger: str | None = None):
    """Stream: the first n posts by post_id of every one-second batch."""
    def compute(rows: DataFrame, lo: int, hi: int) -> DataFrame:
        return preview(rows.dropDuplicates(["post_id"]), n)
    return run_stream(post_rows(posts).writeStream.option("checkpointLocation", checkpoint)
                      .foreachBatch(second_sink(root, compute)), trigger)


def _update_totals(ledger: Ledger, batch: DataFrame, batch_id: int) -> tuple[int, int] | None:
    """Land the batch, refresh its seconds' stats and the running totals after them.

    Returns the touched span in epoch seconds.
    """
    span = W.tick_bounds(batch.select("batch_time"))
    if span is None:
        return None
    lo, hi = span
    ledger.land_rows(batch, batch_id)
    touched = ledger.rows_between(lo, hi).drop("batch").dropDuplicates(["post_id"])
    ledger.land(touched.groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("n"), F.sum(utf16_length(F.col("text"))).alias("chars")),
        batch_id, "stats")
    before = ledger.latest("totals", "batch_time", F.unix_seconds("batch_time") < lo, TOTALS)
    base = before.orderBy(F.desc("batch_time")).limit(1).collect()
    posts0, chars0 = (base[0]["total_posts"], base[0]["total_chars"]) if base else (0, 0)
    stats = ledger.latest("stats", "batch_time", F.unix_seconds("batch_time") >= lo, STATS)
    run = W.running_sums(stats, "batch_time", ["n", "chars"])
    totals = run.select(
        "batch_time", (F.col("total_n") + F.lit(posts0)).alias("total_posts"),
        (F.col("total_chars") + F.lit(chars0)).alias("total_chars"))
    totals = totals.withColumn("avg_length", F.expr("total_chars div total_posts").cast("long"))
    ledger.land(totals, batch_id, "totals")
    return span


def length_stream(posts: DataFrame, root: str, checkpoint: str, trigger: str | None = None):
    """Stream: posts, characters (UTF-16 units) and truncated mean so far, per second."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _update_totals(Ledger(batch.sparkSession, root), batch, batch_id)
    return run_stream(post_rows(posts).writeStream.option("checkpointLocation", checkpoint)
                      .foreachBatch(handle), trigger)


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).latest("totals", "batch_time", schema=TOTALS)


def archive_stream(posts: DataFrame, root: str, checkpoint: str, limit: int = 1000, trigger: str | None = None):
    """Stream: archive each second of posts as ``Tweets_<ms>`` until more than ``limit`` are saved.

    Seconds are taken in time order; the second that takes the total past
    the limit is archived whole, and nothing after it.  A second whose posts
    come in several micro-batches is written again with all of them.  When a
    second after the limit has come, a ``limit_reached`` marker is published
    and the query is stopped.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = Ledger(spark, root)
        if path_exists(spark, ledger.path("limit_reached")):
            return
        span = _update_totals(ledger, batch, batch_id)
        if span is None:
            return
        totals = read_totals(spark, root)
        stats = ledger.latest("stats", "batch_time", schema=STATS)
        tot = totals.join(stats, "batch_time")
        cut, newest = tot.agg(F.min(F.when(F.col("total_posts") > limit, F.col("batch_time"))), F.max("batch_time")).first()
        touched = batch.select("batch_time").distinct()
        mine = ledger.rows_between(*span).drop("batch").join(touched, "batch_time", "left_semi").dropDuplicates(["post_id"])
        if cut is not None:
            mine = mine.where(F.col("batch_time") <= F.lit(cut))
        archive_batches(mine, ledger.path("archive"))
        ledger.land(mine.select("post_id", "batch_time", "text"), batch_id, "kept")
        if cut is not None and newest > cut:
            ledger.land(spark.createDataFrame([(cut,)], "cut timestamp"), 0, "limit_reached")
    query = (post_rows(posts).writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
             .trigger(**({"processingTime": trigger} if trigger else {"availableNow": True})).start())
    while not query.awaitTermination(1):
        if path_exists(posts.sparkSession, f"{root.rstrip('/')}/limit_reached"):
            query.stop()
    return query


def read_kept(spark: SparkSession, root: str) -> DataFrame:
    """Posts archived by :func:`archive_stream`."""
    return Ledger(spark, root).read("kept", POST_ROWS).drop("batch").dropDuplicates(["post_id"])
