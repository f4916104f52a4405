"""Each stage of the corpus pipeline does its part."""

from __future__ import annotations

import corpus_pipeline
from made_up import SCHEMA, prose, rows
from tidewater.llm import packing


def test_stages(spark, tmp_path):
    item = prose(1, 20)
    passage = prose(5, 60)
    texts = [prose(2, 100), prose(2, 100), f"{prose(3, 100)} {passage}", f"{passage} {prose(4, 100)}", f"{item} {prose(6, 30)}", "123", None]
    table = spark.createDataFrame(rows(texts), SCHEMA)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, left = table, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[0, 1, 2, 3, 4], [0, 2, 3, 4], [0, 2, 3, 4], [0, 2, 3]]
    assert {r.text for r in docs.where("doc_id = 3").collect()} == {prose(4, 100)}
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == {0, 2, 3} and "ids" in packing.pack(docs, packing.default_tokenizer()).columns
