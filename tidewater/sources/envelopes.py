"""Line sources carried inside other records: event envelopes and topic records.

Both decode binary payloads as UTF-8 on the executors with the built-in
``make_valid_utf8``, which replaces every invalid byte sequence by U+FFFD
and changes nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The topic that carries access-log lines.
LOG_TOPIC = "testLogs"


def decode_utf8(binary) -> F.Column:
    """Binary payload as text, invalid sequences replaced by U+FFFD."""
    col = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(col.cast("string"))


def envelope_lines(envelopes: DataFrame) -> DataFrame:
    """One line per distinct event_id: ``event_id, arrival_ts, value``."""
    return (envelopes.select("event_id", "arrival_ts", decode_utf8("body").alias("value"))
            .dropDuplicates(["event_id"]))


def envelope_decode_report(envelopes: DataFrame) -> DataFrame:
    """Per source host: envelopes, bodies that are not valid UTF-8, empty bodies."""
    rows = envelopes.select(
        "event_id", F.try_element_at("headers", F.lit("host")).alias("host"),
        (~F.is_valid_utf8(F.col("body").cast("string"))).alias("bad"),
        (F.octet_length("body") == 0).alias("empty"))
    uniq = rows.dropDuplicates(["event_id"])
    return uniq.groupBy("host").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.sum(F.col("bad").cast("long")).alias("bad_utf8"),
        F.sum(F.col("empty").cast("long")).alias("empty"))


def topic_lines(records: DataFrame, topics: Sequence[str] = (LOG_TOPIC,)) -> DataFrame:
    """Records of the listed topics with a value, decoded, one per (topic, partition, offset)."""
    return (records.where(F.col("topic").isin(list(topics)) & F.col("value").isNotNull())
            .select("topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"),
                    decode_utf8("value").alias("value"))
            .dropDuplicates(["topic", "partition", "offset"]))


def topic_offset_progress(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records, redeliveries and latest time."""
    return (records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count_distinct("offset").alias("records"), F.count(F.lit(1)).alias("rows"),
                 F.max("timestamp").alias("last_ts"))
            .select("topic", "partition", "min_offset", "max_offset", "records",
                    (F.col("rows") - F.col("records")).alias("redelivered"), "last_ts"))


def record_seq(topics: Sequence[str]) -> F.Column:
    """A per-record id ordered by (topic, partition, offset), with no global numbering.

    The topic's place in the list goes in the top bits, the partition below
    it and the offset (under 2^40) at the bottom.
    """
    topic_pos = F.array_position(F.array(*[F.lit(t) for t in topics]), F.col("topic"))
    return (topic_pos.cast("long") * F.lit(1 << 56) + F.col("partition").cast("long") * F.lit(1 << 40)
            + F.col("offset"))


def topic_stream_lines(records: DataFrame, topics: Sequence[str] = (LOG_TOPIC,)) -> DataFrame:
    """Records of the listed topics as access lines ``seq, arrival_ts, value``.

    Row-wise only, so it serves streams; redelivered records share ``seq``
    and are counted once downstream.
    """
    return (records.where(F.col("topic").isin(list(topics)) & F.col("value").isNotNull())
            .select(record_seq(topics).alias("seq"), F.col("timestamp").alias("arrival_ts"),
                    decode_utf8("value").alias("value")))


def topic_log_lines(records: DataFrame, topics: Sequence[str] = (LOG_TOPIC,)) -> DataFrame:
    """Topic records as access lines ``seq, arrival_ts, value``, one per record."""
    return topic_stream_lines(records, topics).dropDuplicates(["seq"])


def broker_records(spark, servers: str, topics: Sequence[str] = (LOG_TOPIC,)) -> DataFrame:
    """Live records from a Kafka-compatible broker, in the stored-record schema.

    Needs Spark's Kafka connector on the class path; offsets are committed
    with the query's checkpoint.  The rest of the pipeline is the same as
    for landed records.
    """
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics)).load()
            .select("topic", "partition", "offset", "timestamp", "key", "value"))
