"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of 13 words.  A text can only contain a
window if it contains the window's rarest word, so that one word is the
necessary prefix of the window's set: the join looks for it alone.  Its place
in the window gives where the window would start and end; what lies within
the text is compared word by word.

Windows are sent to all tasks in blocks of bounded size, one pass over the
documents for each block, so the size of the benchmark never decides whether
a join is possible.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.llm.words import CAPITALS, PUNCTUATION, SMALL, with_findings, words
from tidewater.sources.tables import read_table

WINDOW_WORDS = 13
#: Windows in a block: about 10 MB to each executor.
BLOCK_WINDOWS = 50_000


def item_windows(items: DataFrame, text: str = "text", key: str = "item_id") -> DataFrame:
    """Distinct windows of the items, ``window, item_ids``; an item with fewer words is one window."""
    w = words(F.translate(F.col(text), CAPITALS, SMALL), PUNCTUATION)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW_WORDS + 1, F.lit(1)))
    return (items.select(F.col(key).cast("string").alias("item_id"), w.alias("w")).where(F.size("w") > 0)
            .select("item_id", "w", F.explode(starts).alias("at"))
            .select("item_id", F.slice("w", F.col("at"), WINDOW_WORDS).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))


def contamination(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids, contaminated`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window and
    ``contaminated`` means at least one in twenty.  Texts and items that are
    null have no words; rows that repeat an id share their findings.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    windows = materialize(item_windows(items), "windows")
    blocks = -(-windows.count() // BLOCK_WINDOWS)
    found = [_occurrences(docs, windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == k)) for k in range(blocks)]
    if not found:
        found = [docs.where("false").select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("size"),
                                            F.array(F.lit("")).alias("item_ids"))]
    spans = F.array_sort(F.collect_set(F.struct("start", "size")))
    state = lambda end, total: F.struct(end.cast("int").alias("end"), total.cast("long").alias("total"))
    covered = lambda s: F.aggregate(
        s, state(F.lit(0), F.lit(0)),
        lambda acc, x: state(F.greatest(acc["end"], x["start"] + x["size"]), acc["total"] + F.greatest(
            x["start"] + x["size"] - F.greatest(acc["end"], x["start"]), F.lit(0))), lambda acc: acc["total"])
    hits = (reduce(DataFrame.union, found).groupBy("doc_id")
            .agg(spans.alias("spans"), F.flatten(F.collect_set("item_ids")).alias("item_ids"))
            .select("doc_id", covered(F.col("spans")).alias("n_hit"),
                    F.sort_array(F.array_distinct("item_ids")).alias("item_ids")))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (with_findings(docs, "text", hits)
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated")))


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where the windows of one block stand: ``doc_id, start, size, item_ids``."""
    # Lower case beyond A-Z finds a few places too many; the comparison below is exact.
    w = docs.select("doc_id", words(F.col("text"), PUNCTUATION).alias("w"))
    vocabulary = windows.select(F.explode("window").alias("word")).select(F.lower("word").alias("word")).distinct()
    counts = (w.select(F.explode("w").alias("word")).select(F.lower("word").alias("word"))
              .join(F.broadcast(vocabulary), "word").groupBy("word").agg(F.count("*").alias("n")))
    rarest = F.min_by(F.struct("word", "place"), F.struct("n", "word", "place"))
    prefixes = (windows.select("window", "item_ids", F.posexplode("window").alias("place", "word"))
                .withColumn("word", F.lower("word")).join(counts, "word", "left")
                .groupBy("window").agg(F.count_if(F.col("n").isNull()).alias("unseen"), rarest.alias("first"),
                                       F.first("item_ids").alias("item_ids"))
                .where("unseen = 0")    # a word that no document has
                .select(F.col("first.word").alias("word"), "first.place", "item_ids", F.size("window").alias("size"),
                        F.array_join("window", " ").alias("passage")))
    prefixes = materialize(prefixes, "prefixes")
    start = F.col("pos") - F.col("place")
    same = F.translate(F.array_join(F.slice("w", start + 1, F.col("size")), " "), CAPITALS, SMALL) == F.col("passage")
    return (w.select("doc_id", "w", F.posexplode("w").alias("pos", "raw"))
            .join(F.broadcast(prefixes), F.lower("raw") == F.col("word"))
            .where(F.when((start >= 0) & (start + F.col("size") <= F.size("w")), same).otherwise(False))
            .select("doc_id", start.alias("start"), "size", "item_ids"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated rows."""
    found = contamination(docs, items).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    found = contamination(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                          read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
