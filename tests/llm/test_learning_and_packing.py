"""Held-out accuracy of the classifiers and exact token sequences."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from made_up import ODD, SCHEMA, documents, prose, rows
from tidewater.llm import cotraining, language_id, packing


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "äöüßé"}
    data = [(k, prose(k, 12, letters[name]), name, None, 0, "", "") for k, name in enumerate(list(letters) * 40)]
    data += [(1000 + k, text, None, None, 0, "", "") for k, text in enumerate(ODD)]
    docs = spark.createDataFrame(data, SCHEMA)
    coder = language_id.fit(docs.where(~language_id.is_held_out()))
    got = {r.doc_id: r for r in language_id.identify(docs, coder, ["doc_id"]).collect()}
    assert all(got[k].lang_pred == name for k, _, name, *_ in data if name)
    assert {got[1000 + k].lang_pred for k in (0, 1, 2, 6, 9)} == {"und"}
    assert language_id.keep_identified(docs.limit(0)).columns == docs.columns


def test_codewords_differ_enough():
    for n in (2, 4, 7, 30):
        code = language_id.codewords(n)
        distance = (code[:, None] != code[None]).sum(axis=2)
        assert distance[~np.eye(n, dtype=bool)].min() >= code.shape[1] // 2


def test_cotraining_finds_symbol_texts(spark):
    texts = [prose(k, 40) if k % 3 else prose(k, 40).replace(" ", "## ") for k in range(300)] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(100)] + [(7, None)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in cotraining.quality_scores(docs, labels).collect()}
    assert len(got) == len(texts) and np.mean([got[k] == (k % 3 > 0) for k in range(100, 300)]) > 0.97
    assert cotraining.quality_scores(docs, labels.limit(0)).count() == len(texts)


def test_scores_do_not_depend_on_partitions(spark):
    texts = [prose(k, 40) if k % 3 else prose(k, 40).replace(" ", "## ") for k in range(300)] + [*ODD, prose(1, 40)]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id < 5"))
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(60)], "doc_id long, quality int")
    scores = [sorted((r.doc_id, r.score) for r in cotraining.quality_scores(df, labels).collect())
              for df in (docs.coalesce(1), docs.repartition(7), docs.orderBy("text"))]
    assert np.allclose(scores[0], scores[1], atol=1e-9) and np.allclose(scores[0], scores[2], atol=1e-9)


def test_cotraining_finds_repeated_sentences(spark):
    texts = [prose(k, 60) if k % 2 else " ".join([prose(k, 12)] * 5) for k in range(600)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in cotraining.quality_scores(documents(spark, texts), labels).collect()}
    assert np.mean([got[k] == (k % 2) for k in range(300, 600)]) > 0.97


def test_pieces_hold_the_tokens_of_the_reference_tokenizer(spark):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD, " " * 1_000_000, "\n" * 1_000_000 + "x", "a" + " \n\u3000" * 2000 + " b", "a  b \n c<|endoftext|> it's 12", prose(1, 2000)]
    got = packing.with_checksums(packing.pack(documents(spark, texts), packing.default_tokenizer())).collect()
    assert len({r.sequence_id for r in got}) == len(got)
    for k, text in enumerate(texts):
        ids = np.array(coder.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted((r for r in got if r.doc_id == k), key=lambda r: r.start)
        assert [r.length for r in pieces] == packing.piece_lengths(len(ids))
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) and r.doc_tokens == len(ids) for r in pieces)


def test_longest_sequence_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        packing.pack(documents(spark, []), packing.default_tokenizer(), 1000)
