"""License notices in texts, found by diagonal voting.

Every pair of neighbouring words votes, wherever a template has the same
pair, for the diagonal (place in the text minus place in the template).  An
exact copy puts all its votes on one diagonal; a copy with words put in or
left out spreads over neighbouring ones, which are merged before the share
of the template they cover is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import PUNCTUATION, with_findings, words
from tidewater.sources.tables import read_table

#: Phrases that name a license wherever their words stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Longer notices, which may differ from the template in a few words.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this work is licensed under cc by 4 0": "cc-by-4.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the creative commons attribution": "creative-commons",
}
#: Share of a notice's word pairs that a copy has at least.
LEAST_SHARE = 0.75
#: Words put in or left out between two diagonals of one copy.
NEIGHBOURS = 2


def find_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for every row.

    Places are word numbers from 0.  ``score`` is the best covered share of a
    template.  Null is an empty text; rows that repeat an id share its places.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    pairs = [(template, label, exact, k, a, b, len(template.split()) - 1)
             for table, exact in ((PHRASES, True), (NOTICES, False)) for template, label in table.items()
             for k, (a, b) in enumerate(zip(template.split(), template.split()[1:]))]
    templates = docs.sparkSession.createDataFrame(
        pairs, "template string, label string, exact boolean, place int, a string, b string, pairs int").select(
        "template", "label", "exact", "place", "pairs", F.xxhash64("a", "b").alias("gram"))

    w = words(F.lower("text"), PUNCTUATION)
    rolling = (docs.select("doc_id", w.alias("w")).where(F.size("w") > 1)
               .select("doc_id", F.posexplode(F.arrays_zip("w", F.slice("w", 2, F.size("w") - 1).alias("next"))))
               .select("doc_id", "pos", F.xxhash64("col.w", "col.next").alias("gram")))
    diagonals = (rolling.join(F.broadcast(templates), "gram")    # the templates are the two tables above
                 .groupBy("doc_id", "template", "label", "exact", "pairs", (F.col("pos") - F.col("place")).alias("diagonal"))
                 .agg(F.expr("bit_or(shiftleft(1L, place))").alias("votes")))

    near = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > NEIGHBOURS, F.lit(True)) | F.col("exact")
    spans = (diagonals.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(near))
             .groupBy("doc_id", "template", "label", "exact", "pairs", "copy")
             .agg(F.min("diagonal").alias("start"), F.expr("bit_count(bit_or(votes))").alias("n")))
    share = F.col("n") / F.col("pairs")
    base = F.col("exact") & (share == 1)
    labels = lambda of: F.array_join(F.sort_array(F.collect_set(F.when(of, F.col("label")))), ",")
    found = spans.groupBy("doc_id").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), labels(base).alias("base_labels"),
        labels(base | (~F.col("exact") & (share >= LEAST_SHARE))).alias("labels"), F.max(share).alias("score"))
    return (with_findings(docs, "text", found)
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")),
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return find_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
