"""Structuring access-log lines: the log table, request records and classes.

Each operator takes a DataFrame of lines (``seq, arrival_ts, value`` and
optionally more) and adds columns made of built-in expressions.  Lines are
parsed before de-duplication so that only the needed fields are shuffled;
the few redelivered copies cost one extra parse each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import logs as L
from tidewater.operators.windows import distinct_by

LOG_TABLE_COLUMNS = ["seq", "arrival_ts", "is_valid", *L.LOG_FIELDS]


def parsed(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines with ``is_valid`` and the nine fields added (NULL when invalid)."""
    keep = keep if keep is not None else [c for c in lines.columns if c != "value"]
    return L.parse_access_log(lines, keep)


def access_log_table(lines: DataFrame) -> DataFrame:
    """One row per distinct seq with the validity flag and nine fields."""
    return distinct_by(parsed(lines, ["seq", "arrival_ts"]), "seq").select(*LOG_TABLE_COLUMNS)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` from ``time_text`` (zone discarded, NULL if unreadable)."""
    return df.withColumn("event_time", L.event_time(F.col("time_text")))


def valid_log_entries(lines: DataFrame) -> DataFrame:
    """Valid lines only, per distinct seq: ``seq, status, event_time``."""
    p = parsed(lines, ["seq"]).where("is_valid")
    return distinct_by(with_event_time(p).select("seq", "status", "event_time"), "seq")


def log_event_time(lines: DataFrame) -> DataFrame:
    """Per distinct seq: the bracketed time text and its timestamp."""
    p = with_event_time(parsed(lines, ["seq"]))
    return distinct_by(p.select("seq", "time_text", "event_time"), "seq")


def request_urls(lines: DataFrame) -> DataFrame:
    """Per distinct seq: ``seq, batch_time, url`` by the strict three-piece rule."""
    p = parsed(lines, ["seq", "arrival_ts"])
    return distinct_by(p.select("seq", L.batch_time(F.col("arrival_ts")).alias("batch_time"),
                                L.strict_url(F.col("is_valid"), F.col("request")).alias("url")),
                       "seq")


def request_records(lines: DataFrame) -> DataFrame:
    """Per distinct seq: lenient url, integer status and agent; bad lines give error, 0, error."""
    p = parsed(lines, ["seq", "arrival_ts"])
    valid = F.col("is_valid")
    return distinct_by(p.select(
        "seq",
        L.batch_time(F.col("arrival_ts")).alias("batch_time"),
        L.lenient_url(valid, F.col("request")).alias("url"),
        F.when(valid, L.status_code(F.col("status"))).otherwise(F.lit(0)).cast("int").alias("status"),
        F.when(valid, F.col("agent")).otherwise(F.lit(L.BAD_LINE)).alias("agent")), "seq")


def click_pairs(lines: DataFrame) -> DataFrame:
    """Per distinct seq: ``seq, batch_time, ip, url`` for sessionization.

    A bad line gives ip ``error`` and url ``error``; a missing IP stays NULL.
    """
    p = parsed(lines, ["seq", "arrival_ts"])
    valid = F.col("is_valid")
    return distinct_by(p.select(
        "seq",
        L.batch_time(F.col("arrival_ts")).alias("batch_time"),
        F.when(valid, F.col("ip")).otherwise(F.lit(L.BAD_LINE)).alias("ip"),
        L.lenient_url(valid, F.col("request")).alias("url")), "seq")


def click_rows(lines: DataFrame) -> DataFrame:
    """Click pairs before de-duplication (copies share seq and every column)."""
    p = parsed(lines, ["seq", "arrival_ts"])
    valid = F.col("is_valid")
    return p.select(
        "seq",
        L.batch_time(F.col("arrival_ts")).alias("batch_time"),
        F.when(valid, F.col("ip")).otherwise(F.lit(L.BAD_LINE)).alias("ip"),
        L.lenient_url(valid, F.col("request")).alias("url"))


def status_classes(lines: DataFrame) -> DataFrame:
    """Per distinct seq: ``seq, batch_time, status_class``."""
    p = parsed(lines, ["seq", "arrival_ts"])
    return distinct_by(p.select(
        "seq", L.batch_time(F.col("arrival_ts")).alias("batch_time"),
        L.status_class(F.col("is_valid"), F.col("status")).alias("status_class")), "seq")


def arrival_batches(lines: DataFrame) -> DataFrame:
    """Per distinct seq: ``seq, arrival_ts, batch_time``."""
    return distinct_by(lines.select("seq", "arrival_ts",
                                    L.batch_time(F.col("arrival_ts")).alias("batch_time")), "seq")


def quarantine_split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid structured rows, invalid raw rows), each one row per distinct seq."""
    p = L.parse_access_log(lines, ["seq", "arrival_ts", "segment", "value"])
    p = distinct_by(p, "seq")
    good = p.where("is_valid").select(*LOG_TABLE_COLUMNS)
    bad = p.where(~F.col("is_valid")).select("seq", "arrival_ts", "segment", "value")
    return good, bad
