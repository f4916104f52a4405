"""Jobs over envelopes and topic records, and top urls fed by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.logs import top_urls_from_lines
from tidewater.sources import envelopes as E
from tidewater.sources.tables import log_envelopes, topic_records


def envelope_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope bodies as text lines, one per distinct event_id."""
    return E.envelope_lines(log_envelopes(spark, data_dir))


def envelope_decode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid and empty envelope bodies per source host."""
    return E.envelope_decode_report(log_envelopes(spark, data_dir))


def topic_lines(spark: SparkSession, data_dir: str, topics=(E.LOG_TOPIC,)) -> DataFrame:
    """Decoded values of the listed topics, one per record."""
    return E.topic_lines(topic_records(spark, data_dir), topics)


def topic_offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range and record counts per topic partition."""
    return E.topic_offset_progress(topic_records(spark, data_dir))


def top_urls_from_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top urls of the last five minutes with envelope bodies as lines."""
    lines = E.envelope_lines(log_envelopes(spark, data_dir)).select(
        F.col("event_id").alias("seq"), "arrival_ts", "value")
    return top_urls_from_lines(lines)


def top_urls_from_topic(spark: SparkSession, data_dir: str, topics=(E.LOG_TOPIC,)) -> DataFrame:
    """Top urls of the last five minutes with log-topic records as lines."""
    return top_urls_from_lines(E.topic_log_lines(topic_records(spark, data_dir), topics))
