"""Streaming readers over landed files.

Live transports (a socket, a message broker, an RPC listener) all end up
as records landed in a folder or a topic; here each is read with Spark's
file source and a declared schema, so offsets are the set of files seen
and a restarted query picks up only new files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_FILE_SCHEMA = "seq bigint, arrival_ts timestamp, value string"
POST_SCHEMA = ("post_id bigint, arrival_ts timestamp, created_at timestamp, author_id bigint, "
               "lang string, text string")
ENVELOPE_SCHEMA = "event_id bigint, arrival_ts timestamp, headers map<string,string>, body binary"
TOPIC_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, key binary, "
                "value binary")
CLUSTER_SCHEMA = "seq bigint, arrival_ts timestamp, role string, value string"


def _reader(spark: SparkSession, max_files: int | None):
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader


def line_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Landed log lines (Parquet with a declared schema), plus ``batch_time``.

    Each row carries its arrival time and delivery offset, so results never
    depend on how lines were grouped into files or micro-batches.
    """
    df = _reader(spark, max_files).schema(LINE_FILE_SCHEMA).parquet(folder)
    return df.withColumn("batch_time", F.timestamp_seconds(F.unix_seconds("arrival_ts") + 1))


def records_stream(spark: SparkSession, folder: str, schema: str,
                   max_files: int | None = None) -> DataFrame:
    """Any landed records with a declared schema."""
    return _reader(spark, max_files).schema(schema).parquet(folder)


def text_dir_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lines of text files added under ``folder``, with the file they came from.

    ``segment`` is the file's path below ``folder``.  The file source keeps
    the list of processed files in the checkpoint, so a restart reads only
    new files.
    """
    base = folder.rstrip("/")
    df = (_reader(spark, max_files).option("lineSep", "\n")
          .option("recursiveFileLookup", "true").text(base))
    path = F.col("_metadata.file_path")
    segment = F.regexp_extract(path, r"^(?:file:)?/*" + _strip_scheme(base).lstrip("/") + r"/(.*)$", 1)
    return df.select(segment.alias("segment"), "value")


def _strip_scheme(path: str) -> str:
    return re.escape(re.sub(r"^file:", "", path))


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket, stamped with its arrival.

    ``arrival_ts`` is the time the line was read; a socket has no offsets,
    so ``seq`` is a hash of the arrival time and the text, and a restart
    cannot replay lost lines.  Use landed files or a broker for anything
    that must survive a failure.
    """
    df = (spark.readStream.format("socket").option("host", host).option("port", port)
          .option("includeTimestamp", "true").load())
    return df.select(F.xxhash64("timestamp", "value").alias("seq"),
                     F.col("timestamp").alias("arrival_ts"), "value",
                     F.timestamp_seconds(F.unix_seconds("timestamp") + 1).alias("batch_time"))
