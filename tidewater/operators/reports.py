"""The daily traffic report, computable for any range of days on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import logs as L
from tidewater.operators.logs import parsed
from tidewater.operators.sessions import GAP_SECONDS
from tidewater.operators.windows import DAY_SECONDS, keyed_previous


def report_rows(lines: DataFrame) -> DataFrame:
    """The fields of log lines that the report needs: ``seq, batch_time, is_valid, ip, url, status, bytes``."""
    digits = F.col("bytes").rlike(r"\A[0-9]{1,18}\z")
    return parsed(lines, ["seq", "arrival_ts"]).select(
        "seq", L.batch_time(F.col("arrival_ts")).alias("batch_time"), "is_valid", "ip",
        L.strict_url(F.col("is_valid"), F.col("request")).alias("url"), L.status_code(F.col("status")).alias("status"),
        F.when(digits, F.col("bytes").try_cast("long")).alias("bytes"))


def daily_report(rows: DataFrame, first_day: int | None = None, last_day: int | None = None,
                 gap: int = GAP_SECONDS) -> DataFrame:
    """One row per day with lines: ``day, lines, invalid, visitors, bytes, errors, sessions, top_url``.

    A session counts on the day of its first click, which is a click without
    another in the ``gap`` seconds before it.  So the days ``first_day`` to
    ``last_day`` (since 1970) need their own rows and the last ``gap``
    seconds before them, and no others.  ``bytes`` is null where the sum
    does not fit.
    """
    # batch_time is the end of a line's second, so midnight belongs to the day before.
    number = lambda time: F.floor((F.unix_seconds(time) - 1) / DAY_SECONDS)
    rows = rows.dropDuplicates(["seq"]).withColumn("day", number("batch_time"))
    wanted = F.lit(True) if first_day is None else F.col("day").between(first_day, last_day)
    inside = rows.where(wanted)

    totals = inside.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("is_valid")).alias("invalid"),
        F.coalesce(F.try_sum("bytes"), F.when(F.count("bytes") == 0, 0)).alias("bytes"),
        F.count_if(F.col("status").between(500, 599)).alias("errors"))
    visitors = inside.where("ip is not null").select("day", "ip").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("visitors"))
    urls = inside.where(F.col("url") != L.ERROR_URL).groupBy("day", "url").agg(F.count(F.lit(1)).alias("n"))
    top = urls.groupBy("day").agg(F.min(F.struct((-F.col("n")).alias("n"), "url"))["url"].alias("top_url"))
    active = keyed_previous(rows.where("ip is not null").select("ip", "batch_time").distinct(), ["ip"], "batch_time", ["batch_time"])
    begins = F.col("prev_batch_time").isNull() | (F.unix_seconds("batch_time") - F.unix_seconds("prev_batch_time") > gap)
    sessions = (active.where(begins).withColumn("day", number("batch_time")).where(wanted)
                .groupBy("day").agg(F.count(F.lit(1)).alias("sessions")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (totals.join(visitors, "day", "left").join(sessions, "day", "left").join(top, "day", "left")
            .select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "lines", "invalid", count("visitors"), "bytes",
                    "errors", count("sessions"), "top_url"))
