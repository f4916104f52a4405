"""Post-feed jobs: projection, lengths, running totals, previews and capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import materialize, work_dir
from tidewater.functions.logs import batch_time
from tidewater.functions.text import fold_case, is_hashtag, utf16_length
from tidewater.operators import windows as W
from tidewater.operators.sinks import archive_batches as write_archive
from tidewater.sources.tables import posts as read_posts

PREVIEW_ROWS = 10
CAPTURE_LIMIT = 1000
TOP_K = 10


def distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post_id with ``batch_time`` added."""
    p = W.distinct_by(read_posts(spark, data_dir), "post_id")
    return p.withColumn("batch_time", batch_time(F.col("arrival_ts")))


def post_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with a fixed schema: ``seq, arrival_ts, text`` per distinct post."""
    return W.distinct_by(read_posts(spark, data_dir), "post_id").select(
        F.col("post_id").alias("seq"), "arrival_ts", "text")


def post_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each post in UTF-16 code units."""
    return W.distinct_by(read_posts(spark, data_dir, ("post_id", "text")), "post_id").select(
        "post_id", utf16_length(F.col("text")).alias("length"))


def batch_stats(posts: DataFrame) -> DataFrame:
    """Per non-empty batch: ``batch_time, n, chars`` (distinct posts)."""
    return posts.groupBy("batch_time").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum(utf16_length(F.col("text"))).alias("chars"))


def running_from_stats(stats: DataFrame) -> DataFrame:
    """Running totals and truncated mean after every non-empty batch."""
    run = W.running_sums(stats, "batch_time", ["n", "chars"])
    return run.select("batch_time", F.col("total_n").alias("total_posts"),
                      F.col("total_chars").alias("total_chars"),
                      F.expr("total_chars div total_n").cast("long").alias("avg_length"))


def running_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and characters so far, and their truncated mean, after each second."""
    return running_from_stats(materialize(batch_stats(distinct_posts(spark, data_dir)), "post-seconds"))


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per non-empty second and the running total."""
    per = distinct_posts(spark, data_dir).groupBy("batch_time").agg(F.count(F.lit(1)).alias("n"))
    return W.running_sums(per, "batch_time", ["n"]).select(
        "batch_time", "n", F.col("total_n").alias("total"))


def preview(posts: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The n posts with the smallest post_id of every batch, with ``pos``."""
    w = Window.partitionBy("batch_time").orderBy("post_id")
    return (posts.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)
            .select("batch_time", F.col("pos").cast("int").alias("pos"), "post_id", "text"))


def batch_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n posts of every one-second batch."""
    return preview(distinct_posts(spark, data_dir), n)


def capture_cutoff(posts: DataFrame, limit: int = CAPTURE_LIMIT):
    """The batch_time of the batch that first takes the total past ``limit``.

    Batches up to and including it are kept; None keeps every batch.
    """
    per = posts.groupBy("batch_time").agg(F.count(F.lit(1)).alias("n"))
    run = W.running_sums(per, "batch_time", ["n"])
    row = run.where(F.col("total_n") > limit).agg(F.min("batch_time").alias("cut")).first()
    return row["cut"] if row else None


def capped(posts: DataFrame, limit: int = CAPTURE_LIMIT) -> DataFrame:
    """Whole batches up to and including the one that passes ``limit``."""
    cut = capture_cutoff(posts, limit)
    return posts if cut is None else posts.where(F.col("batch_time") <= F.lit(cut))


def capped_capture(spark: SparkSession, data_dir: str, limit: int = CAPTURE_LIMIT) -> DataFrame:
    """Posts of the batches kept by the capture limit: ``post_id, batch_time``."""
    return capped(distinct_posts(spark, data_dir), limit).select("post_id", "batch_time")


def archive_batches(spark: SparkSession, data_dir: str, root: str | None = None,
                    files_per_batch: int | None = 1) -> DataFrame:
    """Write each non-empty batch of post texts as a folder ``Tweets_<batch_ms>``."""
    root = root or work_dir(spark, "archive")
    return write_archive(distinct_posts(spark, data_dir), root, files_per_batch)


def archive_partitions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every partition of every batch without merging files."""
    return archive_batches(spark, data_dir, root, files_per_batch=None)


def hashtag_seconds(posts: DataFrame) -> DataFrame:
    """Hashtag occurrences per tag and second of distinct posts: ``tag, batch_time, n``."""
    words = posts.select("batch_time", F.explode(F.split(F.col("text"), " ", -1)).alias("w"))
    tags = words.select("batch_time", fold_case(F.col("w")).alias("tag")).where(is_hashtag(F.col("tag")))
    return tags.groupBy("tag", "batch_time").agg(F.count(F.lit(1)).alias("n"))


def trending_hashtags(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Top k hashtags of the last five minutes of posts, every second."""
    posts = distinct_posts(spark, data_dir)
    bounds = W.tick_bounds(posts.select("batch_time"))
    tags = materialize(hashtag_seconds(posts), "tag-seconds")
    return W.sliding_top_k(tags, "tag", k, last_tick=bounds[1] if bounds else None)
