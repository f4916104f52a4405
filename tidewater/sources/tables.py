"""Readers for the stored input tables.

Every reader selects only the columns its jobs need, so the Parquet scan
reads just those (``ReadSchema`` in the plan), and leaves filters to
Catalyst so they reach the scan as ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.config import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """A stored table, optionally narrowed to ``columns``."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def access_lines(spark: SparkSession, data_dir: str,
                 columns: tuple[str, ...] = ("seq", "arrival_ts", "value")) -> DataFrame:
    """Access-log lines as they landed: ``seq, arrival_ts, segment, value``."""
    return read_table(spark, data_dir, "access_lines", list(columns))


def log_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event envelopes: ``event_id, arrival_ts, headers, body``."""
    return read_table(spark, data_dir, "log_envelopes")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message-log records: ``topic, partition, offset, timestamp, key, value``."""
    return read_table(spark, data_dir, "topic_records")


def posts(spark: SparkSession, data_dir: str,
          columns: tuple[str, ...] = ("post_id", "arrival_ts", "text")) -> DataFrame:
    """Short posts of the live feed."""
    return read_table(spark, data_dir, "posts", list(columns))


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book text, one row per line: ``line_id, book_id, line_no, value``."""
    return read_table(spark, data_dir, "book_lines")


def cluster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering points as text lines: ``seq, arrival_ts, role, value``."""
    return read_table(spark, data_dir, "cluster_lines")


def regression_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled regression points as text lines: ``seq, arrival_ts, role, value``."""
    return read_table(spark, data_dir, "regression_lines")
