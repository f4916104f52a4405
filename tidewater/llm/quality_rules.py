"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds a ratio of counts that are taken once per text.  Nothing is
shuffled and no user function runs, so the filter costs one pass over the
text column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import BLANK, let, words
from tidewater.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
#: Frequent function words by language.  A text may use those of any; languages that are not listed need their own.
STOP_WORDS = {
    "en": "the of and to in is that",
    "de": "der die und das ist von mit",
    "fr": "le la les et des est que",
    "es": "de el los las en por con",
    "it": "il di che è per un non del",
    "pt": "o os do da em um não para",
    "nl": "het een van en dat niet op",
    "pl": "w i na z się nie że do",
    "cs": "a v na se že je to",
    "sv": "och att det som en på är",
    "ru": "и в не на что с он по",
    "uk": "і в не на що з до та",
    "tr": "ve bir bu da için ile",
    "id": "yang dan di itu dengan untuk",
}
#: Name, ratio of two counts, and the least and largest value that prose has.
RULES = [
    ("word_length", "word_chars / n_words", 2.0, 20.0),
    ("symbols", "n_symbols / n_words", 0.0, 0.3),
    ("exclamations", "n_exclamations / n_words", 0.0, 0.5),
    ("stop_words", "n_stop_words / n_words", 0.01, 1.0),
    ("repeated_lines", "n_dup_lines / n_lines", 0.0, 0.5),
]


def repeated_words(text_words: Column) -> Column:
    """Words in three-word windows that the text has more than once.

    The windows are sorted with their positions, so equal ones are neighbours.
    """
    size = F.size(text_words)

    def covered(places: Column) -> Column:
        steps = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(windows: Column) -> Column:
        same = lambda a, b: F.coalesce((a["0"] == b["0"]) & (a["1"] == b["1"]) & (a["2"] == b["2"]), F.lit(False))
        twice = F.filter(windows, lambda w, k: same(w, F.get(windows, k + 1)) | same(w, F.get(windows, k - 1)))
        return let(F.sort_array(F.transform(twice, lambda w: w["3"])), covered)

    windows = F.arrays_zip(*(F.slice(text_words, k, size - 2) for k in (1, 2, 3)), F.sequence(F.lit(1), size - 2))
    names = "struct<`0`:string,`1`:string,`2`:string,`3`:int>"
    return F.when(size < 3, 0).otherwise(let(F.sort_array(windows.cast(f"array<{names}>")), repeats))


def judge(docs: DataFrame, rules: list[tuple[str, str, float, float]] = RULES, text: str = "text",
          key: str = "doc_id") -> DataFrame:
    """Counts, ``base_failed``, ``kept`` and the names of ``broken_rules`` for every row.

    Every text fails that has under 50 words or more than half of them in
    repeated three-word windows; null is an empty text.  Repeated rows get
    equal answers.
    """
    stop_words = sorted({word for listed in STOP_WORDS.values() for word in listed.split()})
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda characters: F.length(body) - F.length(F.translate(body, characters, ""))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda total, x: total + F.length(x)).alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(stop_words))).alias("n_stop_words"))

    def line_counts(kept: Column) -> Column:
        return F.struct(F.size(kept).alias("n_lines"),
                        (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"))

    # A one-row generator keeps the counts from being computed anew for each rule.
    counted = (docs.select(F.col(key).alias("doc_id"), F.inline(F.array(F.struct(
        let(words(body, BLANK), counts).alias("w"), let(lines, line_counts).alias("l"),
        count(SYMBOLS).cast("long").alias("n_symbols"), count("!").alias("n_exclamations")))))
        .select("doc_id", "w.*", "l.*", "n_symbols", "n_exclamations"))
    broken = F.array_compact(F.array(*(
        F.when(~F.expr(f"coalesce(try_divide({ratio.replace(' / ', ', ')}), 0)").between(least, most), F.lit(name))
        for name, ratio, least, most in rules)))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base.alias("base_failed"), (~base & (F.size(broken) == 0)).alias("kept"),
                          F.array_join(broken, ",").alias("broken_rules"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by the rule table."""
    return judge(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
