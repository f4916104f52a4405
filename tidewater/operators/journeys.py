"""What sessions do on the site: pages seen together, and steps reached in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.operators.sessions import GAP_SECONDS, session_seconds

#: Sessions with more pages than this are never expanded into pairs.
WIDE_SESSION = 100


def also_viewed(pages: DataFrame, k: int = 5, least: int = 2, wide: int = WIDE_SESSION) -> DataFrame:
    """The ``k`` pages most alike in audience to each page: ``url, rank, also_viewed, together, score``.

    ``pages`` holds the distinct ``ip, session_start, url``.  Pairs need
    ``least`` common sessions; ``score`` is their share of all sessions with
    either page.

    A crawler's session may hold every page of the site, so only sessions of
    up to ``wide`` pages are expanded into pairs of pages.  The wider ones are
    expanded into pairs of kinds: pages in exactly the same wide sessions are of
    one kind, named by its first page, and share as many of these sessions with
    any given page.  So of pairs that no narrow session has, only the ``k``
    rarest pages of each kind can be among the best.
    """
    views = pages.groupBy("url").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    seen = materialize(pages.join(views.select("url"), "url", "left_semi").select(
        F.concat(F.unix_seconds("session_start").cast("string"), F.lit(" "), "ip").alias("session"), "url"), "session-pages")
    large = materialize(seen.groupBy("session").count().where(F.col("count") > wide).select("session"), "wide-sessions")

    narrow = (seen.join(large, "session", "left_anti").groupBy("session").agg(F.sort_array(F.collect_list("url")).alias("urls"))
              .select("urls", F.posexplode("urls").alias("at", "a"))
              .select("a", F.explode(F.slice("urls", F.col("at") + 2, F.size("urls"))).alias("b"))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("narrow")))

    inside = seen.join(large, "session", "left_semi").groupBy("url").agg(F.sort_array(F.collect_list("session")).alias("inside"))
    kinds = materialize(inside.withColumn("kind", F.min("url").over(Window.partitionBy("inside"))), "page-kinds")
    member = kinds.where("url = kind").select("kind", F.explode("inside").alias("session"))
    shared = materialize(member.withColumnRenamed("kind", "kind_a").join(member.withColumnRenamed("kind", "kind_b"), "session")
                         .where("kind_a <= kind_b").groupBy("kind_a", "kind_b").agg(F.count(F.lit(1)).alias("wide")), "shared-sessions")
    shared = shared.unionByName(shared.where("kind_a < kind_b").select(
        F.col("kind_b").alias("kind_a"), F.col("kind_a").alias("kind_b"), "wide"))
    info = materialize(views.join(kinds.select("url", "kind"), "url", "left"), "pages")
    rarest = (info.where("kind is not null").withColumn("_r", F.row_number().over(Window.partitionBy("kind").orderBy("n", "url")))
              .where(F.col("_r") <= k + 1).select(F.col("url").alias("b"), F.col("kind").alias("kind_b")))    # one may be a itself
    unseen = (info.select(F.col("url").alias("a"), F.col("kind").alias("kind_a"))
              .join(shared.where(F.col("wide") >= least), "kind_a").join(rarest, "kind_b")
              .where("a <> b").select("a", "b", F.lit(0).cast("long").alias("narrow")))

    side = lambda name: info.select(F.col("url").alias(name), F.col("n").alias(f"n_{name}"), F.col("kind").alias(f"kind_{name}"))
    both_ways = narrow.unionByName(narrow.select(F.col("b").alias("a"), F.col("a").alias("b"), "narrow"))
    pairs = (both_ways.unionByName(unseen).groupBy("a", "b").agg(F.sum("narrow").alias("narrow"))
             .join(side("a"), "a").join(side("b"), "b").join(shared, ["kind_a", "kind_b"], "left")
             .withColumn("together", F.col("narrow") + F.coalesce("wide", F.lit(0))).where(F.col("together") >= least)
             .withColumn("score", F.col("together") / (F.col("n_a") + F.col("n_b") - F.col("together"))))
    best = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("a").alias("url"), "rank", F.col("b").alias("also_viewed"), "together", "score"))


def funnel(clicks: DataFrame, prefixes: Sequence[str], gap: int = GAP_SECONDS) -> DataFrame:
    """Sessions per day that reach each step: ``day, step, sessions, share``.

    Step i is reached by a click on a url that starts with ``prefixes[i - 1]``
    after the click that first reached the step before.  A session counts on
    the day its first click arrived; ``share`` is of the day's sessions at
    step 1.  ``clicks`` holds ``seq, batch_time, ip, url`` without null ips.
    """
    key = ["ip", "session_start"]
    seconds = session_seconds(clicks, gap)
    matches = F.array_compact(F.array(*[F.when(F.col("url").startswith(p), i) for i, p in enumerate(prefixes, 1)]))
    steps = materialize(clicks.select("ip", "batch_time", "seq", F.explode(matches).alias("step"))
                        .join(seconds.select("ip", "batch_time", "session_start"), ["ip", "batch_time"])
                        .select(*key, "step", F.struct("batch_time", "seq").alias("at")), "funnel-clicks")
    reached = []
    for step in range(1, len(prefixes) + 1):
        here = steps.where(F.col("step") == step)
        if reached:
            here = here.join(reached[-1].select(*key, F.col("at").alias("before")), key).where("at > before")
        reached.append(materialize(here.groupBy(*key, "step").agg(F.min("at").alias("at")), "funnel-step"))
    counted = reached[0]
    for more in reached[1:]:
        counted = counted.unionByName(more)
    # batch_time is the end of a click's second, so the first one of a day belongs to the day before.
    day = F.to_date(F.timestamp_seconds(F.unix_seconds("session_start") - 1)).alias("day")
    counts = counted.groupBy(day, "step").agg(F.count(F.lit(1)).alias("sessions"))
    days = seconds.where("sec_rank = 1").select(day).distinct().select(
        "day", F.explode(F.sequence(F.lit(1), F.lit(len(prefixes)))).alias("step"))
    full = days.join(counts, ["day", "step"], "left").select("day", "step", F.coalesce("sessions", F.lit(0)).alias("sessions"))
    first = F.max(F.when(F.col("step") == 1, F.col("sessions"))).over(Window.partitionBy("day"))
    return full.select("day", "step", "sessions", F.try_divide("sessions", first).alias("share"))
