"""Column expressions over the words of a text, for operators that stay in DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space.
BLANK = r"[\x20\x09-\x0D]+"
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column, separator: str) -> Column:
    """The words of a text in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def with_findings(docs: DataFrame, text: str, found: DataFrame, separator: str = PUNCTUATION) -> DataFrame:
    """``doc_id, n_words`` of every row, with the columns that ``found`` has for its id."""
    counted = docs.select(F.col("doc_id").alias("row_id"), F.size(words(F.col(text), separator)).cast("long").alias("n_words"))
    return (counted.join(found, counted.row_id.eqNullSafe(found.doc_id), "left").drop("doc_id")
            .withColumnRenamed("row_id", "doc_id"))
