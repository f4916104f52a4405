"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and all but the last return documents with the same
columns.  Every stage's result is written before the next one reads it, so a
lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.config import materialize
from tidewater.llm import decontamination, language_id, near_duplicates, packing, repeated_passages
from tidewater.sources.tables import read_table


def clear_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or between two languages."""
    return language_id.keep_identified(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has."""
    return repeated_passages.cut_repeats(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of up to 1024 tokens, with their ids."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", clear_language),
    ("near duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("benchmarks", no_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
