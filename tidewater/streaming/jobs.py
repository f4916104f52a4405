"""Structured Streaming jobs: sources to ledger-backed results.

Every job here is one streaming query that reads new input, does the
row-wise work (parsing, keys) in the streaming plan, and hands each
micro-batch to a ``foreachBatch`` function.  That function lands the rows,
works out which ticks or seconds the batch can change, recomputes exactly
those from the landed rows with the batch operators of this library, and
publishes them as a new version.  Offsets live in the query's checkpoint
folder, so a stopped query resumes where it left off; replayed batches
change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions import logs as L
from tidewater.operators import health as H
from tidewater.operators import logs as O
from tidewater.operators import windows as W
from tidewater.operators.batch_sql import REPORTS, run_per_batch, run_reports
from tidewater.streaming.ledger import Ledger
from tidewater.streaming.seen_ids import first_copies

# Every this many micro-batches, published results are compacted so that
# readers start from one copy instead of every version.
COMPACT_EVERY = 50


PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SHUFFLE = "spark.sql.shuffle.partitions"


def run_stream(writer, trigger: str | None = None, keeps_state: bool = False) -> StreamingQuery:
    """Start a query; without ``trigger`` it processes everything available and stops.

    With a ``trigger`` such as ``"1 second"`` the query goes on looking for new
    input at that interval and is returned running.  State is kept in RocksDB:
    keyed state needs it, and it is not bound by an executor's memory.

    A query that ``keeps_state`` opens, saves and uploads every partition of its
    state in every micro-batch, however little is in it.  So it gets two
    partitions a core at most; its checkpoint keeps their number for later runs.
    """
    conf = writer._spark.conf      # after a foreachBatch, the active session can be another one
    before = {name: conf.get(name) for name in (PROVIDER, SHUFFLE)}
    conf.set(PROVIDER, ROCKSDB)      # a started query keeps its own copy of the settings
    if keeps_state:
        conf.set(SHUFFLE, min(int(before[SHUFFLE]), 2 * writer._spark.sparkContext.defaultParallelism))
    try:
        if trigger is not None:
            return writer.trigger(processingTime=trigger).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for name, value in before.items():
            conf.set(name, value)
    if query.exception() is not None:
        raise query.exception()
    return query


def _span(df: DataFrame, col: str = "batch_time") -> tuple[int, int] | None:
    return W.tick_bounds(df.select(col), col)


def tick_sink(root: str, compute: Callable[[DataFrame, int, int], DataFrame],
              size: int = W.WINDOW_SECONDS, key: str = "window_end"):
    """``foreachBatch`` function for results defined per one-second tick.

    ``compute(rows, a, b)`` gets the landed rows with ``batch_time`` in
    [a - size + 1, b] and returns the results of ticks a..b.  A batch whose
    seconds span [lo, hi] changes ticks lo..hi + size - 1; when it moves
    the last second forward, the ticks after the previous last second are
    recomputed too.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = Ledger(spark, root)
        span = _span(batch)
        if span is None:
            return
        before = marked_span(ledger, below=batch_id)
        ledger.land_rows(batch, batch_id)
        mark(ledger, batch_id, span)
        lo, hi = span
        last = hi if before is None else max(before[1], hi)
        a = lo if before is None else min(lo, before[1] + 1)
        b = min(hi + size - 1, last)
        rows = ledger.rows_between(a - size + 1, b).drop("batch")
        ledger.land_ticks(compute(rows, a, b), batch_id, "ticks", (a, b), key)
        if batch_id and batch_id % COMPACT_EVERY == 0:
            ledger.compact("ticks", key, batch_id)
    return handle


MARKS = "lo bigint, hi bigint"


def mark(ledger: Ledger, batch_id: int, span: tuple[int, int]) -> None:
    """Record the first and last second of a landed batch (one tiny row)."""
    ledger.land(ledger.spark.createDataFrame([span], MARKS), batch_id, "marks")


def marked_span(ledger: Ledger, below: int | None = None) -> tuple[int, int] | None:
    """First and last second over the recorded batches (those before ``below``).

    Reads one row per batch instead of the landed rows themselves.
    """
    marks = ledger.read("marks", MARKS)
    if below is not None:
        marks = marks.where(F.col("batch") < below)
    row = marks.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    return None if row is None or row["lo"] is None else (int(row["lo"]), int(row["hi"]))


def second_sink(root: str, compute: Callable[[DataFrame, int, int], DataFrame]):
    """``foreachBatch`` function for results defined per second of data.

    ``compute(rows, lo, hi)`` gets all landed rows of the seconds lo..hi
    and returns their results.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = Ledger(spark, root)
        span = _span(batch)
        if span is None:
            return
        ledger.land_rows(batch, batch_id)
        lo, hi = span
        rows = ledger.rows_between(lo, hi).drop("batch")
        # A second whose new result is empty must lose its old rows.
        ledger.land(rows.select("batch_time").distinct(), batch_id, "ticks__keys")
        ledger.land_ticks(compute(rows, lo, hi), batch_id, "ticks", span, "batch_time")
        if batch_id and batch_id % COMPACT_EVERY == 0:
            ledger.compact("ticks", "batch_time", batch_id)
    return handle


def append_sink(root: str):
    """``foreachBatch`` function that lands every micro-batch as it is."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        Ledger(batch.sparkSession, root).land(batch, batch_id, "rows")
    return handle


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """All rows landed by :func:`append_sink` (each micro-batch once)."""
    return Ledger(spark, root).read("rows").drop("batch")


# --- log lines ------------------------------------------------------------------

LINE_SCHEMA = "seq bigint, arrival_ts timestamp, value string"


def strict_url_rows(lines: DataFrame) -> DataFrame:
    """Stateless part of the top-url job: ``seq, batch_time, url``."""
    p = O.parsed(lines, ["seq", "arrival_ts"])
    return p.select("seq", L.batch_time(F.col("arrival_ts")).alias("batch_time"),
                    L.strict_url(F.col("is_valid"), F.col("request")).alias("url"))


def status_class_rows(lines: DataFrame) -> DataFrame:
    p = O.parsed(lines, ["seq", "arrival_ts"])
    return p.select("seq", L.batch_time(F.col("arrival_ts")).alias("batch_time"),
                    L.status_class(F.col("is_valid"), F.col("status")).alias("status_class"))


def _url_counts(rows: DataFrame, a: int, b: int) -> DataFrame:
    per_sec = W.per_second_counts(rows, ["url"])
    counts = W.sliding_counts(per_sec, ["url"], last_tick=b)
    return counts.where(F.unix_seconds("window_end") >= a)


def _top_urls(rows: DataFrame, a: int, b: int) -> DataFrame:
    per_sec = W.per_second_counts(rows, ["url"])
    top = W.sliding_top_k(per_sec, "url", 10, last_tick=b)
    return top.where(F.unix_seconds("window_end") >= a)


def sliding_url_counts_stream(lines: DataFrame, root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Stream: per-tick url counts over the last 300 s, kept in ``root``."""
    return run_stream(strict_url_rows(lines).writeStream
                      .option("checkpointLocation", checkpoint)
                      .foreachBatch(tick_sink(root, _url_counts)), trigger)


def top_urls_stream(lines: DataFrame, root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Stream: the ten most requested urls of the last five minutes, every tick."""
    return run_stream(strict_url_rows(lines).writeStream
                      .option("checkpointLocation", checkpoint)
                      .foreachBatch(tick_sink(root, _top_urls)), trigger)


def read_ticks(spark: SparkSession, root: str, key: str = "window_end") -> DataFrame:
    """Latest published result of every tick."""
    return Ledger(spark, root).latest_ticks("ticks", key)


def _alarm(rows: DataFrame, a: int, b: int) -> DataFrame:
    totals = H.health_totals(rows.sparkSession, rows, bounds=(a, b))
    return H.error_alarm(totals)


def error_alarm_stream(lines: DataFrame, root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Stream: per-tick alarm verdict over the last five minutes of arrivals."""
    return run_stream(status_class_rows(lines).writeStream
                      .option("checkpointLocation", checkpoint)
                      .foreachBatch(tick_sink(root, _alarm)), trigger)


def read_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Every tick from the first to the last second, empty windows included."""
    ledger = Ledger(spark, root)
    span = marked_span(ledger)
    if span is None:
        return spark.createDataFrame(
            [], "window_end timestamp, success bigint, failure bigint, ratio double, verdict string")
    ticks = W.dense_ticks(spark, span[0], span[1])
    got = ledger.latest_ticks("ticks", "window_end")
    filled = ticks.join(got, "window_end", "left").select(
        "window_end", F.coalesce("success", F.lit(0)).cast("long").alias("success"),
        F.coalesce("failure", F.lit(0)).cast("long").alias("failure"))
    return H.error_alarm(filled)


# --- per-batch SQL ------------------------------------------------------------------

def request_record_rows(lines: DataFrame) -> DataFrame:
    p = O.parsed(lines, ["seq", "arrival_ts"])
    valid = F.col("is_valid")
    return p.select(
        "seq", L.batch_time(F.col("arrival_ts")).alias("batch_time"),
        L.lenient_url(valid, F.col("request")).alias("url"),
        F.when(valid, L.status_code(F.col("status"))).otherwise(F.lit(0)).cast("int").alias("status"),
        F.when(valid, F.col("agent")).otherwise(F.lit(L.BAD_LINE)).alias("agent"))


def requests_sql_stream(lines: DataFrame, root: str, checkpoint: str,
                        query: str = "select agent, count(*) as total from requests group by agent",
                        trigger: str | None = None) -> StreamingQuery:
    """Stream: each one-second batch as view ``requests``, with ``query`` run per batch.

    A second may arrive over several micro-batches, so its query is rerun
    over all landed rows of that second; the newest result wins.
    """
    def compute(rows: DataFrame, lo: int, hi: int) -> DataFrame:
        return run_per_batch(rows.dropDuplicates(["seq"]).drop("seq"), query)

    return run_stream(request_record_rows(lines).writeStream
                      .option("checkpointLocation", checkpoint)
                      .foreachBatch(second_sink(root, compute)), trigger)


def requests_reports_stream(lines: DataFrame, root: str, checkpoint: str,
                            reports: dict[str, str] = REPORTS, trigger: str | None = None) -> StreamingQuery:
    """Stream: named SQL reports on each one-second batch, kept as ``batch_time, report, item, value``."""
    def compute(rows: DataFrame, lo: int, hi: int) -> DataFrame:
        return run_reports(rows.dropDuplicates(["seq"]).drop("seq"), reports)

    return run_stream(request_record_rows(lines).writeStream
                      .option("checkpointLocation", checkpoint)
                      .foreachBatch(second_sink(root, compute)), trigger)


# --- hourly counts in complete mode ------------------------------------------------------

def hourly_status_stream(lines: DataFrame, root: str, checkpoint: str,
                         dedupe: bool = False, trigger: str | None = None) -> StreamingQuery:
    """Stream: status counts per event-time hour, the whole table every trigger.

    No watermark: every hour stays open, so a line however late revises its
    hour.  With ``dedupe`` repeated seqs count once, however late they come.
    """
    p = O.with_event_time(O.parsed(lines, [c for c in lines.columns if c != "value"]).where("is_valid"))
    p = p.where(F.col("event_time").isNotNull())
    if dedupe:
        p = first_copies(p.select("seq", "event_time", "status"))
    agg = (p.groupBy(F.window("event_time", "1 hour").alias("w"), "status").count()
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "status", F.col("count").alias("n")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A few rows an hour.  A sort over many partitions would first sample them, and so update the state twice.
        ordered = batch.repartition(1).sortWithinPartitions("window_start", "status")
        Ledger(batch.sparkSession, root).land(ordered, batch_id, "snapshots")

    return run_stream(agg.writeStream.outputMode("complete")
                      .option("checkpointLocation", checkpoint).foreachBatch(handle), trigger, keeps_state=True)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot written by a complete-mode job."""
    df = Ledger(spark, root).read("snapshots")
    newest = df.agg(F.max("batch")).first()[0]
    return df.where(F.col("batch") == newest).drop("batch")


def word_count_stream(lines: DataFrame, root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Stream: complete word counts of book lines, re-emitted every trigger."""
    from tidewater.plans.text import count_words, words_of

    def handle(batch: DataFrame, batch_id: int) -> None:
        Ledger(batch.sparkSession, root).land(batch, batch_id, "snapshots")

    return run_stream(count_words(words_of(lines)).writeStream.outputMode("complete")
                      .option("checkpointLocation", checkpoint).foreachBatch(handle), trigger, keeps_state=True)
