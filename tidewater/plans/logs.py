"""Access-log jobs over the stored ``access_lines`` table.

Each function takes a session and the folder holding the tables and
returns a DataFrame; nothing is collected except the first and last tick of
a span (two numbers) where a job needs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import materialize, work_dir
from tidewater.functions import logs as L
from tidewater.operators import health as H
from tidewater.operators import journeys as J
from tidewater.operators import logs as O
from tidewater.operators import sessions as S
from tidewater.operators import windows as W
from tidewater.operators.batch_sql import run_per_batch
from tidewater.operators.heavy_hitters import approx_sliding_top_k
from tidewater.operators.sinks import write_quarantine
from tidewater.sources.tables import access_lines

TOP_K = 10


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_lines(spark, data_dir)


def _bounds(lines: DataFrame) -> tuple[int, int] | None:
    """First and last tick of the lines, from the arrival column alone."""
    return W.tick_bounds(lines.select(L.batch_time(F.col("arrival_ts")).alias("batch_time")))


# --- structuring -----------------------------------------------------------

def access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine named fields and a validity flag per distinct seq."""
    return O.access_log_table(_lines(spark, data_dir))


def valid_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines only, with status text and event time."""
    return O.valid_log_entries(_lines(spark, data_dir))


def log_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bracketed time text and its UTC timestamp, zone dropped."""
    return O.log_event_time(_lines(spark, data_dir))


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict three-piece url per distinct seq."""
    return O.request_urls(_lines(spark, data_dir))


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient url, integer status and agent per distinct seq."""
    return O.request_records(_lines(spark, data_dir))


def click_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client IP and lenient url per distinct seq."""
    return O.click_pairs(_lines(spark, data_dir))


def status_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success, Failure or Other per distinct seq."""
    return O.status_classes(_lines(spark, data_dir))


def arrival_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-second arrival batch of every distinct seq."""
    return O.arrival_batches(_lines(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct seqs and repeats per landed segment."""
    lines = access_lines(spark, data_dir, ("seq", "segment"))
    return (lines.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("distinct_seq"))
            .select("segment", "rows", "distinct_seq",
                    (F.col("rows") - F.col("distinct_seq")).alias("repeated")))


def bad_line_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines failing the grammar per arrival minute."""
    lines = _lines(spark, data_dir)
    marked = lines.select("seq", L.minute_start(F.col("arrival_ts")).alias("minute_start"),
                          L.is_valid_line(F.col("value")).alias("ok"))
    per_minute = (marked.groupBy("minute_start", "ok").agg(F.count_distinct("seq").alias("n"))
                  .groupBy("minute_start")
                  .agg(F.sum("n").alias("lines"),
                       F.sum(F.when(~F.col("ok"), F.col("n")).otherwise(0)).alias("invalid")))
    return per_minute.select("minute_start", F.col("lines").cast("long").alias("lines"),
                             F.col("invalid").cast("long").alias("invalid"),
                             (F.col("invalid") / F.col("lines")).cast("double").alias("rate"))


# --- sliding windows over arrival time --------------------------------------

def _strict_url_rows(lines: DataFrame) -> DataFrame:
    p = O.parsed(lines, ["seq", "arrival_ts"])
    return p.select("seq", L.batch_time(F.col("arrival_ts")).alias("batch_time"),
                    L.strict_url(F.col("is_valid"), F.col("request")).alias("url"))


def sliding_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per url over the last 300 s at every one-second tick."""
    lines = _lines(spark, data_dir)
    per_sec = W.per_second_counts(_strict_url_rows(lines), ["url"])
    bounds = _bounds(lines)
    return W.sliding_counts(per_sec, ["url"], last_tick=bounds[1] if bounds else None)


def top_urls(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most requested urls of the last five minutes at every tick."""
    return top_urls_from_lines(_lines(spark, data_dir), k)


def top_urls_from_lines(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top urls of any line source with ``seq, arrival_ts, value``.

    The per-second counts feed both the intervals and their lower bounds,
    so they are written once; the last tick is the last second of any line.
    """
    bounds = _bounds(lines)
    per_sec = materialize(W.per_second_counts(_strict_url_rows(lines), ["url"]), "url-seconds")
    return W.sliding_top_k(per_sec, "url", k, last_tick=bounds[1] if bounds else None)


def approx_top_urls_sliding(spark: SparkSession, data_dir: str, k: int = TOP_K, error: float = 0.01) -> DataFrame:
    """Top urls of the last five minutes with a count error of at most ``error`` of the window, in bounded memory."""
    lines = _lines(spark, data_dir)
    bounds = _bounds(lines)
    return approx_sliding_top_k(_strict_url_rows(lines), "url", k, error=error, last_tick=bounds[1] if bounds else None)


def top_talkers_sliding(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k client IPs with most valid requests over the last five minutes."""
    lines = _lines(spark, data_dir)
    p = O.parsed(lines, ["seq", "arrival_ts"]).where("is_valid AND ip IS NOT NULL")
    rows = p.select("seq", L.batch_time(F.col("arrival_ts")).alias("batch_time"), "ip")
    per_sec = materialize(W.per_second_counts(rows, ["ip"]), "ip-seconds")
    return W.sliding_top_k(per_sec, "ip", k)


def _class_rows(lines: DataFrame) -> DataFrame:
    p = O.parsed(lines, ["seq", "arrival_ts"])
    return p.select("seq", L.batch_time(F.col("arrival_ts")).alias("batch_time"),
                    L.status_class(F.col("is_valid"), F.col("status")).alias("status_class"))


def sliding_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per status class over the last 300 s at every tick."""
    lines = _lines(spark, data_dir)
    per_sec = W.per_second_counts(_class_rows(lines), ["status_class"])
    bounds = _bounds(lines)
    return W.sliding_counts(per_sec, ["status_class"], last_tick=bounds[1] if bounds else None)


def health_totals_from_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Success and failure counts per tick for any line source."""
    return H.health_totals(spark, _class_rows(lines), bounds=_bounds(lines))


def health_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successes and failures of the last 300 s, one row per tick."""
    return health_totals_from_lines(spark, _lines(spark, data_dir))


def error_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick: alarm when 5xx exceed half the 2xx of the last five minutes."""
    return H.error_alarm(health_totals(spark, data_dir))


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous runs of alarm ticks with their peak failure count."""
    return H.alarm_episodes(error_alarm(spark, data_dir))


def alarm_recovery_time(spark: SparkSession, data_dir: str, hold: int = W.WINDOW_SECONDS) -> DataFrame:
    """Seconds from the end of each alarm episode to ``hold`` seconds of ok verdicts in a row."""
    return H.alarm_recovery(materialize(error_alarm(spark, data_dir), "verdicts"), hold)


# --- per-batch and per-hour aggregates --------------------------------------

def agent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per agent within each one-second batch (not cumulative)."""
    lines = _lines(spark, data_dir)
    p = O.parsed(lines, ["seq", "arrival_ts"])
    rows = p.select("seq", L.batch_time(F.col("arrival_ts")).alias("batch_time"),
                    F.when(F.col("is_valid"), F.col("agent")).otherwise(F.lit(L.BAD_LINE)).alias("agent"))
    return (rows.groupBy("batch_time", "agent").agg(F.count_distinct("seq").alias("total")))


def _timed_valid(lines: DataFrame) -> DataFrame:
    """Valid lines with a readable event time, before de-duplication."""
    p = O.with_event_time(O.parsed(lines, ["seq", "arrival_ts"]).where("is_valid"))
    return p.where(F.col("event_time").isNotNull())


def hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per status per event-time hour; late lines count in their hour."""
    return hourly_status_from_lines(_lines(spark, data_dir))


def hourly_status_from_lines(lines: DataFrame) -> DataFrame:
    rows = _timed_valid(lines).select("seq", "status", L.hour_start(F.col("event_time")).alias("window_start"))
    return (rows.groupBy("window_start", "status").agg(F.count_distinct("seq").alias("n"))
            .select("window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "status", "n"))


def late_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly status counts with no lateness limit: every late line revises its hour."""
    return hourly_status_counts(spark, data_dir)


def status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly status counts with ``pos``, their position by hour then status.

    The numbering window sees one row per (hour, status), a table bounded
    by the span and the handful of status codes.
    """
    hourly = hourly_status_counts(spark, data_dir)
    w = Window.orderBy("window_start", "status")
    return hourly.select(F.row_number().over(w).cast("long").alias("pos"),
                         "window_start", "window_end", "status", "n")


def bytes_served_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and numeric bytes served per event-time hour."""
    rows = W.distinct_by(_timed_valid(_lines(spark, data_dir)).select(
        "seq", L.hour_start(F.col("event_time")).alias("hour_start"),
        F.when(L.all_digits(F.col("bytes")), F.col("bytes").try_cast("long")).alias("b")), "seq")
    return rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("bytes"))


def distinct_ips_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct client IPs per event-time hour."""
    rows = _timed_valid(_lines(spark, data_dir)).where(F.col("ip").isNotNull())
    return (rows.select(L.hour_start(F.col("event_time")).alias("hour_start"), "ip")
            .groupBy("hour_start").agg(F.count_distinct("ip").alias("ips")))


def approx_distinct_ips_hourly(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client IPs per event-time hour (HyperLogLog++).

    Copies of a line carry the same IP, so they never inflate the sketch and
    no de-duplication shuffle is needed.
    """
    rows = _timed_valid(_lines(spark, data_dir)).where(F.col("ip").isNotNull())
    return (rows.select(L.hour_start(F.col("event_time")).alias("hour_start"), "ip")
            .groupBy("hour_start").agg(F.approx_count_distinct("ip", rsd).alias("ips")))


def approx_bytes_quantiles_hourly(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of numeric bytes per hour."""
    rows = W.distinct_by(_timed_valid(_lines(spark, data_dir))
                         .where(L.all_digits(F.col("bytes")))
                         .select("seq", L.hour_start(F.col("event_time")).alias("hour_start"),
                                 F.col("bytes").try_cast("long").alias("b")), "seq")
    q = F.percentile_approx("b", [0.5, 0.95, 0.99], accuracy)
    return (rows.where(F.col("b").isNotNull()).groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
            .select("hour_start", "requests", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p95"), F.col("q")[2].cast("long").alias("p99")))


def status_class_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success, failure and other counts per event-time hour."""
    rows = _timed_valid(_lines(spark, data_dir)).select(
        "seq", L.hour_start(F.col("event_time")).alias("hour_start"),
        L.status_class(F.lit(True), F.col("status")).alias("cls"))
    per = rows.groupBy("hour_start", "cls").agg(F.count_distinct("seq").alias("n"))
    pick = lambda name: F.sum(F.when(F.col("cls") == name, F.col("n")).otherwise(0)).cast("long")
    return per.groupBy("hour_start").agg(pick("Success").alias("success"),
                                         pick("Failure").alias("failure"),
                                         pick("Other").alias("other"))


def _top_per_group(counts: DataFrame, group: str, key: str, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.desc("n"), F.asc(key))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int").alias("rank"), key, "n"))


def top_urls_hourly(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most requested strict urls per event-time hour."""
    rows = _timed_valid(_lines(spark, data_dir)).select(
        "seq", L.hour_start(F.col("event_time")).alias("hour_start"),
        L.strict_url(F.lit(True), F.col("request")).alias("url"))
    counts = rows.groupBy("hour_start", "url").agg(F.count_distinct("seq").alias("n"))
    return _top_per_group(counts, "hour_start", "url", k)


def error_urls_top(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k urls with most 5xx responses per arrival hour (lenient url)."""
    p = O.parsed(_lines(spark, data_dir), ["seq", "arrival_ts"]).where("is_valid")
    code = L.status_code(F.col("status"))
    rows = p.where(code.between(500, 599)).select(
        "seq", L.hour_start(F.col("arrival_ts")).alias("hour_start"),
        L.lenient_url(F.lit(True), F.col("request")).alias("url"))
    counts = rows.groupBy("hour_start", "url").agg(F.count_distinct("seq").alias("n"))
    return _top_per_group(counts, "hour_start", "url", k)


def late_line_report(spark: SparkSession, data_dir: str, min_late: int = 3600) -> DataFrame:
    """Lines logged more than an hour before they arrived."""
    rows = _timed_valid(_lines(spark, data_dir)).select(
        "seq", "arrival_ts", "event_time",
        (F.unix_seconds("arrival_ts") - F.unix_seconds("event_time")).alias("lateness_s"))
    return W.distinct_by(rows.where(F.col("lateness_s") > min_late), "seq")


def url_hit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total requests per strict url over the whole log."""
    rows = _strict_url_rows(_lines(spark, data_dir))
    return rows.groupBy("url").agg(F.count_distinct("seq").alias("n"))


# --- sessions ----------------------------------------------------------------

def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rows, parsed once and written, since every session job reads them several times."""
    return materialize(O.click_rows(_lines(spark, data_dir)), "clicks")


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per client IP ending after 30 idle minutes."""
    return S.sessions(_clicks(spark, data_dir))


def session_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click: session length so far and the session's first urls."""
    return S.session_updates(_clicks(spark, data_dir))


def session_snapshot(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Live sessions at tick ``at``, by default the last batch_time."""
    lines = _lines(spark, data_dir)
    if at is None:
        bounds = _bounds(lines)
        if bounds is None:
            return spark.createDataFrame([], "ip string, session_length bigint, clickstream array<string>")
        at = _ts(bounds[1])
    return S.session_snapshot(materialize(O.click_rows(lines), "clicks"), at)


def _ts(epoch_seconds: int):
    return dt.datetime.fromtimestamp(epoch_seconds, tz=dt.timezone.utc)


def sessions_sql(spark: SparkSession, data_dir: str, query: str = "select * from sessionData",
                 at=None) -> DataFrame:
    """Expose the live-session snapshot as view ``sessionData`` and run SQL on it."""
    snap = session_snapshot(spark, data_dir, at).select(
        "ip", F.col("session_length").alias("sessionLength"), "clickstream")
    snap.createOrReplaceTempView("sessionData")
    return spark.sql(query)


def requests_sql(spark: SparkSession, data_dir: str,
                 query: str = "select agent, count(*) as total from requests group by agent") -> DataFrame:
    """Run a SQL query over view ``requests`` on every one-second batch alone."""
    rec = request_records(spark, data_dir).select("batch_time", "url", "status", "agent")
    return run_per_batch(rec, query)


def url_sessions_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions see each number of distinct urls: ``distinct_urls, sessions``."""
    clicks = _clicks(spark, data_dir)
    return (S.session_pages(clicks).groupBy("ip", "session_start").agg(F.count(F.lit(1)).alias("distinct_urls"))
            .groupBy("distinct_urls").agg(F.count(F.lit(1)).alias("sessions")))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing pages: requests, number of linking pages and the one most requests came from."""
    log = access_log_table(spark, data_dir).where("is_valid")
    missing = (log.where(L.status_code(F.col("status")) == 404)
               .select(L.lenient_url(F.col("is_valid"), F.col("request")).alias("url"), "referer"))
    per_referer = missing.groupBy("url", "referer").agg(F.count(F.lit(1)).alias("n"))
    known = ~F.col("referer").isin("-", "")
    return per_referer.groupBy("url").agg(
        F.sum("n").alias("hits"), F.count_if(known).alias("linking_pages"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "referer")))["referer"].alias("top_referer"))


def also_viewed_pages(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every page, the ``k`` pages most often seen in the same sessions."""
    clicks = _clicks(spark, data_dir).where(F.col("ip") != L.BAD_LINE)    # null ips go too
    return J.also_viewed(S.session_pages(clicks).where(F.col("url") != L.ERROR_URL), k)


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions start on each url."""
    firsts = S.session_first_url(_clicks(spark, data_dir))
    return firsts.groupBy("url").agg(F.count(F.lit(1)).alias("sessions"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive url pairs within sessions."""
    return S.page_transitions(_clicks(spark, data_dir))


def bounce_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of single-click sessions per hour of session start."""
    sess = S.session_spans(_clicks(spark, data_dir))
    return (sess.select(L.hour_start(F.col("session_start")).alias("hour_start"), "session_length")
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum(F.when(F.col("session_length") == 1, 1).otherwise(0)).cast("long").alias("bounces"))
            .select("hour_start", "sessions", "bounces",
                    (F.col("bounces") / F.col("sessions")).cast("double").alias("bounce_rate")))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions have each hit count."""
    return (S.session_spans(_clicks(spark, data_dir)).groupBy("session_length")
            .agg(F.count(F.lit(1)).alias("sessions")))


def active_sessions_per_minute(spark: SparkSession, data_dir: str, gap: int = S.GAP_SECONDS) -> DataFrame:
    """Live sessions at every whole minute of the span.

    A session is live at minute t when it started at or before t and its
    last click is at most ``gap`` seconds before t.  Each session adds +1 at
    its first live minute and -1 after its last; a running sum over the
    minutes (one row per minute) gives the live count.
    """
    lines = _lines(spark, data_dir)
    bounds = _bounds(lines)
    if bounds is None:
        return spark.createDataFrame([], "minute timestamp, live bigint")
    lo_min = bounds[0] // 60 * 60
    hi_min = bounds[1] // 60 * 60
    sess = S.session_spans(materialize(O.click_rows(lines), "clicks"), gap)
    start = F.ceil(F.unix_seconds("session_start") / 60) * 60
    end = F.floor((F.unix_seconds("last_seen") + gap) / 60) * 60
    spans = sess.select(F.greatest(start, F.lit(lo_min)).alias("a"),
                        F.least(end, F.lit(hi_min)).alias("b")).where(F.col("a") <= F.col("b"))
    deltas = (spans.select(F.explode(F.array(F.struct(F.col("a").alias("m"), F.lit(1).alias("d")),
                                             F.struct((F.col("b") + 60).alias("m"), F.lit(-1).alias("d"))))
                           .alias("x"))
              .select("x.*").groupBy("m").agg(F.sum("d").alias("d")))
    minutes = spark.range(lo_min, hi_min + 60, 60).select(F.col("id").alias("m"))
    dense = (minutes.join(deltas, "m", "left")
             .select(F.timestamp_seconds("m").alias("minute"), F.coalesce("d", F.lit(0)).alias("d")))
    return W.running_sums(dense, "minute", ["d"], prefix="live_").select(
        "minute", F.col("live_d").cast("long").alias("live"))


def log_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid rows to a structured table and invalid lines to a quarantine.

    Both tables land under ``out_dir`` (a fresh folder under the shared
    checkpoint folder by default); each seq is written once.  Returns the
    quarantine as read back from storage.
    """
    out_dir = out_dir or work_dir(spark, "quarantine")
    lines = access_lines(spark, data_dir, ("seq", "arrival_ts", "segment", "value"))
    _, bad_path = write_quarantine(lines, out_dir)
    return spark.read.parquet(bad_path)
