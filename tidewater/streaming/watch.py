"""Jobs that keep an eye on the site: a corrected daily report, and notices of trouble."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.config import materialize
from tidewater.operators import health as H
from tidewater.operators import windows as W
from tidewater.operators.reports import daily_report, report_rows
from tidewater.operators.sessions import GAP_SECONDS
from tidewater.streaming.jobs import COMPACT_EVERY, mark, marked_span, run_stream, status_class_rows
from tidewater.streaming.ledger import Ledger

SILENCE_SECONDS = 60
PAUSE_SECONDS = 1800
NOTICES = "sent_at timestamp, kind string, success bigint, failure bigint"


# --- daily report ---------------------------------------------------------------

def _report_sink(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger = Ledger(batch.sparkSession, root)
        span = W.tick_bounds(batch.select("batch_time"))
        if span is None:
            return
        ledger.land_rows(batch, batch_id)
        # A late click can also join a session of the next day to its own.
        first, last = (span[0] - 1) // W.DAY_SECONDS, (span[1] - 1) // W.DAY_SECONDS + 1
        rows = ledger.rows_between(first * W.DAY_SECONDS + 1 - GAP_SECONDS, (last + 1) * W.DAY_SECONDS).drop("batch")
        ledger.land(daily_report(rows, first, last), batch_id, "days")
        if batch_id and batch_id % COMPACT_EVERY == 0:
            ledger.compact("days", "day", batch_id)
    return handle


def daily_report_stream(lines: DataFrame, root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Stream: publish the traffic report of each day, and again whenever more of its lines land."""
    return run_stream(report_rows(lines).writeStream.option("checkpointLocation", checkpoint)
                      .foreachBatch(_report_sink(root)), trigger)


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The newest report of every day."""
    return Ledger(spark, root).latest("days", "day")


# --- notices ----------------------------------------------------------------------

def troubles(rows: DataFrame, first: int, last: int, silence: int = SILENCE_SECONDS) -> DataFrame:
    """``t, kind, success, failure`` for every tick first..last with errors or silence.

    ``rows`` holds ``seq, batch_time, status_class`` of all lines from one
    window before ``first``.
    """
    spark = rows.sparkSession
    verdicts = H.error_alarm(H.health_totals(spark, rows, bounds=(first, last)))
    per_second = W.per_second_counts(rows, [])
    heard = W.sliding_counts(per_second, [], size=silence, last_tick=last).select("window_end", F.lit(True).alias("heard"))
    kinds = F.array_compact(F.array(F.when(F.col("verdict") == "alarm", "errors"), F.when(F.col("heard").isNull(), "silence")))
    return verdicts.join(heard, "window_end", "left").select(
        F.unix_seconds("window_end").alias("t"), F.explode(kinds).alias("kind"), "success", "failure")


def due_notices(found: DataFrame, last_sent: dict[str, int], pause: int = PAUSE_SECONDS) -> list[tuple]:
    """The notices to send for ``found`` troubles, oldest first, given when each kind was last sent.

    Each pass asks for the next notice of every kind, so the driver gets one
    row per notice and never the troubles themselves.
    """
    free = {kind: t + pause for kind, t in last_sent.items()}
    due = []
    while True:
        allowed = F.lit(True)
        for kind, t in free.items():
            allowed = allowed & ((F.col("kind") != kind) | (F.col("t") >= t))
        following = found.where(allowed).groupBy("kind").agg(F.min(F.struct("t", "success", "failure")).alias("x")).collect()
        if not following:
            return sorted(due)
        for row in following:
            due.append((dt.datetime.fromtimestamp(row.x.t, dt.timezone.utc), row.kind, row.x.success, row.x.failure))
            free[row.kind] = row.x.t + pause


def site_watch_stream(lines: DataFrame, root: str, checkpoint: str, send: Callable[[Row], None], trigger: str | None = None,
                      silence: int = SILENCE_SECONDS, pause: int = PAUSE_SECONDS, delay: int = 1) -> StreamingQuery:
    """Stream: call ``send`` with a notice when errors raise the alarm or no line comes for ``silence`` seconds.

    Notices of one kind are at least ``pause`` seconds apart, also across
    restarts.  A tick is judged once a line ``delay`` seconds newer has come:
    1 allows for files cut within a second, more for files that land late, 0
    is for files of whole seconds.  A notice is recorded before it is sent; after a
    crash in between it is sent on restart, and ``sent_at`` and ``kind`` tell
    a receiver if it has had it already.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = Ledger(spark, root)
        span = W.tick_bounds(batch.select("batch_time"))
        if span is None:
            return
        before = marked_span(ledger, below=batch_id)
        ledger.land_rows(batch, batch_id)
        mark(ledger, batch_id, span)
        first = span[0] if before is None else before[1] - delay + 1
        if before is not None:
            first = max(first, before[0])
        last = max(span[1], before[1] if before else span[1]) - delay
        sent = ledger.read("notices", NOTICES).where(F.col("batch") < batch_id)
        last_sent = {r.kind: r.t for r in sent.groupBy("kind").agg(F.max(F.unix_seconds("sent_at")).alias("t")).collect()}
        due = []
        if first <= last:
            rows = ledger.rows_between(first - max(W.WINDOW_SECONDS, silence) + 1, last)
            due = due_notices(materialize(troubles(rows, first, last, silence), "troubles"), last_sent, pause)
        ledger.land(spark.createDataFrame(due, NOTICES), batch_id, "notices")
        if ledger.read("handed_over", "n int").where(F.col("batch") == batch_id).isEmpty():
            for notice in ledger.read("notices").where(F.col("batch") == batch_id).drop("batch").orderBy("sent_at", "kind").collect():
                send(notice)
            ledger.land(spark.createDataFrame([(len(due),)], "n int"), batch_id, "handed_over")

    return run_stream(status_class_rows(lines).writeStream.option("checkpointLocation", checkpoint)
                      .foreachBatch(handle), trigger)


def read_notices(spark: SparkSession, root: str) -> DataFrame:
    """All notices sent so far."""
    return Ledger(spark, root).read("notices", NOTICES).drop("batch")
