"""Per-client sessions with an idle gap, built so that no key is a hot spot.

A crawler may send a third of all lines and never go idle, so nothing here
puts all clicks of one IP into one task.  The plan works on three levels:

* clicks, partitioned by (ip, second): rank inside the second, keep the
  first ten per second (a window group limit that also runs map-side);
* seconds, one row per (ip, second) with its distinct hit count: session
  boundaries come from the gap between consecutive active seconds of an IP,
  a table bounded by the length of the span, not by traffic;
* sessions: totals and the first ten URLs, gathered from the first ten
  active seconds of the session only.

NULL IPs and the ``error`` key of bad lines are keys like any other, so all
joins on ``ip`` are null-safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.operators import windows as W

GAP_SECONDS = 1800
MAX_CLICKS = 10


def _on(left: str, right: str, *cols: str) -> Column:
    """Join condition on ``ip`` (null-safe) and further columns of aliased sides."""
    cond = F.col(f"{left}.ip").eqNullSafe(F.col(f"{right}.ip"))
    for c in cols:
        cond = cond & (F.col(f"{left}.{c}") == F.col(f"{right}.{c}"))
    return cond


def session_seconds(clicks: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Per (ip, second): ``ip, batch_time, hits, session_start, hits_before, sec_rank``.

    ``hits_before`` counts the session's clicks in earlier seconds and
    ``sec_rank`` is the second's 1-based position in its session.  A gap of
    exactly ``gap`` seconds continues the session.  Every scan over a key's
    seconds runs in day blocks (see ``keyed_previous`` and
    ``keyed_running``), so an IP that is active every second of a long span
    is still spread over many tasks.
    """
    sec = materialize(clicks.groupBy("ip", "batch_time").agg(F.count_distinct("seq").alias("hits")),
                      "active-seconds")
    prev = W.keyed_previous(sec, ["ip"], "batch_time", ["batch_time"])
    s, p = F.unix_seconds("batch_time"), F.unix_seconds("prev_batch_time")
    flagged = prev.select(
        "ip", "batch_time", "hits", F.lit(1).alias("one"),
        F.when(F.col("prev_batch_time").isNull() | (s - p > gap), F.col("batch_time")).alias("start_here"))
    scanned = W.keyed_running(flagged, ["ip"], "batch_time", [
        ("start_here", "max", "session_start", True),
        ("hits", "sum", "hits_upto", False),
        ("one", "sum", "secs_upto", False)]).alias("c")
    at_start = scanned.select("ip", F.col("batch_time").alias("session_start"),
                              F.col("hits_upto").alias("start_hits"),
                              F.col("secs_upto").alias("start_secs")).alias("a")
    joined = scanned.join(at_start, _on("c", "a", "session_start"))
    return materialize(joined.select(
        F.col("c.ip").alias("ip"), "batch_time", "hits", F.col("c.session_start").alias("session_start"),
        (F.col("hits_upto") - F.col("start_hits")).cast("long").alias("hits_before"),
        (F.col("secs_upto") - F.col("start_secs") + 1).cast("int").alias("sec_rank")), "session-seconds")


def first_clicks_per_second(clicks: DataFrame, k: int = MAX_CLICKS) -> DataFrame:
    """The first k distinct clicks (by seq) of every (ip, second)."""
    w = Window.partitionBy("ip", "batch_time").orderBy("seq")
    return (clicks.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= k)
            .dropDuplicates(["ip", "batch_time", "seq"]).drop("_r"))


def session_first_urls(clicks: DataFrame, seconds: DataFrame, k: int = MAX_CLICKS) -> DataFrame:
    """Per session: ``ip, session_start, first_urls`` (first k urls in click order)."""
    early = seconds.where(F.col("sec_rank") <= k).select("ip", "batch_time", "session_start").alias("e")
    firsts = first_clicks_per_second(clicks, k).alias("f")
    joined = firsts.join(early, _on("f", "e", "batch_time"))
    rows = joined.select(F.col("e.ip").alias("ip"), F.col("e.session_start").alias("session_start"),
                         F.struct(F.col("f.batch_time").alias("bt"), F.col("f.seq").alias("seq"),
                                  F.col("f.url").alias("url")).alias("c"))
    # At most k seconds of k clicks each reach one group.
    return rows.groupBy("ip", "session_start").agg(
        F.transform(F.slice(F.array_sort(F.collect_list("c")), 1, k), lambda c: c["url"]).alias("first_urls"))


def session_spans(clicks: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """One row per session without its urls: ``ip, session_start, last_seen, session_length``.

    For jobs that only count sessions or measure them; it skips gathering
    the first clicks.
    """
    sec = session_seconds(clicks, gap)
    return sec.groupBy("ip", "session_start").agg(
        F.max("batch_time").alias("last_seen"), F.sum("hits").cast("long").alias("session_length"))


def session_pages(clicks: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """The distinct urls of every session: ``ip, session_start, url``."""
    seconds = session_seconds(clicks, gap).select("ip", "batch_time", "session_start").alias("s")
    seen = clicks.select("ip", "batch_time", "url").distinct().alias("c")
    return (seen.join(seconds, _on("c", "s", "batch_time"))
            .select(F.col("s.ip").alias("ip"), "session_start", "url").distinct())


def session_first_url(clicks: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Per session: ``ip, session_start, url`` of its first click.

    The first click of a session is the smallest seq in its first active
    second, so only one click per (ip, second) is kept before the join.
    """
    starts = (session_seconds(clicks, gap).where(F.col("sec_rank") == 1)
              .select("ip", "batch_time", "session_start").alias("s"))
    firsts = (clicks.groupBy("ip", "batch_time").agg(F.min_by("url", "seq").alias("url")).alias("f"))
    return (firsts.join(starts, _on("f", "s", "batch_time"))
            .select(F.col("s.ip").alias("ip"), F.col("s.session_start").alias("session_start"),
                    F.col("f.url").alias("url")))


def sessions(clicks: DataFrame, gap: int = GAP_SECONDS, k: int = MAX_CLICKS) -> DataFrame:
    """One row per session: ``ip, session_start, last_seen, session_length, clickstream``.

    ``clicks`` holds ``seq, batch_time, ip, url``; copies of a seq count once.
    """
    sec = session_seconds(clicks, gap)
    totals = sec.groupBy("ip", "session_start").agg(
        F.max("batch_time").alias("last_seen"),
        F.sum("hits").cast("long").alias("session_length")).alias("t")
    firsts = session_first_urls(clicks, sec, k).alias("u")
    out = totals.join(firsts, _on("t", "u", "session_start"))
    return out.select(F.col("t.ip").alias("ip"), F.col("t.session_start").alias("session_start"),
                      "last_seen", "session_length", F.col("first_urls").alias("clickstream"))


def session_updates(clicks: DataFrame, gap: int = GAP_SECONDS, k: int = MAX_CLICKS) -> DataFrame:
    """One row per distinct click with the session state right after it.

    ``session_length`` is the number of clicks of the session so far and
    ``clickstream`` its first min(session_length, k) urls.
    """
    sec = session_seconds(clicks, gap).alias("s")
    firsts = session_first_urls(clicks, sec, k).alias("u")
    sec_state = sec.join(firsts, _on("s", "u", "session_start")).select(
        F.col("s.ip").alias("ip"), F.col("s.batch_time").alias("batch_time"),
        "hits_before", "first_urls").alias("st")
    w = Window.partitionBy("ip", "batch_time").orderBy("seq")
    ranked = (clicks.repartition("ip", "batch_time")
              .dropDuplicates(["ip", "batch_time", "seq"])
              .withColumn("_r", F.row_number().over(w))).alias("c")
    joined = ranked.join(sec_state, _on("c", "st", "batch_time"))
    length = (F.col("hits_before") + F.col("_r")).cast("long")
    return joined.select(
        F.col("c.seq").alias("seq"), F.col("c.batch_time").alias("batch_time"), F.col("c.ip").alias("ip"),
        length.alias("session_length"),
        F.slice("first_urls", 1, F.least(length, F.lit(k)).cast("int")).alias("clickstream"))


def session_snapshot(clicks: DataFrame, at, gap: int = GAP_SECONDS, k: int = MAX_CLICKS) -> DataFrame:
    """Live sessions at tick ``at`` (a timestamp): ``ip, session_length, clickstream``.

    Only clicks up to ``at`` count; a session is live if its last click is
    no more than ``gap`` seconds before ``at``.
    """
    upto = clicks.where(F.col("batch_time") <= F.lit(at).cast("timestamp"))
    sess = sessions(upto, gap, k)
    live = sess.where(F.unix_seconds("last_seen") >= F.unix_seconds(F.lit(at).cast("timestamp")) - gap)
    return live.select("ip", "session_length", "clickstream")


def page_transitions(clicks: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Counts of consecutive url pairs inside sessions: ``from_url, to_url, n``.

    Pairs inside one second come from a window over (ip, second); pairs
    across seconds link the last click of an active second to the first
    click of the next active second of the same session.
    """
    uniq = clicks.repartition("ip", "batch_time").dropDuplicates(["ip", "batch_time", "seq"])
    w = Window.partitionBy("ip", "batch_time").orderBy("seq")
    inside = (uniq.select(F.lag("url").over(w).alias("from_url"), F.col("url").alias("to_url"),
                          F.row_number().over(w).alias("_r"))
              .where(F.col("_r") > 1).select("from_url", "to_url"))
    per_sec = uniq.groupBy("ip", "batch_time").agg(
        F.min_by("url", "seq").alias("first_url"), F.max_by("url", "seq").alias("last_url"))
    linked = W.keyed_previous(per_sec, ["ip"], "batch_time", ["batch_time", "last_url"])
    across = (linked.where(F.col("prev_batch_time").isNotNull()
                           & (F.unix_seconds("batch_time") - F.unix_seconds("prev_batch_time") <= gap))
              .select(F.col("prev_last_url").alias("from_url"), F.col("first_url").alias("to_url")))
    return inside.unionByName(across).groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("n"))
