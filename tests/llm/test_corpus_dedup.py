"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from made_up import ASCII_LOWER, ODD, blank_words, documents, prose, rows
from tidewater.llm import near_duplicates, repeated_passages
from tidewater.llm.components import connected


def edited(text: str, places: range) -> str:
    words = text.split(" ")
    for k in places:
        words[k] = f"edit{k}"
    return " ".join(words)


def groups(texts: list, n: int) -> list[tuple]:
    words = [blank_words((t or "").translate(ASCII_LOWER)) for t in texts]
    sets = [{tuple(w[k:k + n]) for k in range(max(len(w) - n, 0) + 1)} if w else set() for w in words]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return [(k, len(s), root[k], root[k] == k) for k, s in enumerate(sets)]


@pytest.mark.parametrize("n", [2, 5])
def test_groups_equal_brute_force(spark, n):
    base, other = prose(1, 200), prose(2, 120)
    # A chain whose ends are only linked through the middle, exact copies, and a family of single edits.
    texts = [edited(base, range(0, 7 * k, 7)) for k in range(12)] + [other] * 4 + [edited(other, range(k, k + 3)) for k in range(30)]
    texts += ODD + ODD + [prose(k, 60) for k in range(10, 30)]
    got = near_duplicates.near_duplicates(documents(spark, texts), words=n)
    assert sorted(tuple(r) for r in got.collect()) == groups(texts, n)


def test_one_of_each_keeps_columns_and_rows_without_id(spark):
    docs = documents(spark, [prose(1, 50), prose(1, 50), None])
    docs = docs.union(docs.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("long")))
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, 0, 2]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_similarity_estimate_is_close():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 2 ** 63, 1000).astype(np.uint64)
    b = np.concatenate([a[:900], rng.integers(0, 2 ** 63, 100).astype(np.uint64)])
    sketches = [near_duplicates.registers(x)[None] for x in (a, b)]
    union = near_duplicates.registers(np.union1d(a, b))
    assert (union == np.maximum(*sketches)[0]).all()
    size = np.array([1000.0])
    assert abs(near_duplicates.similarity(*sketches, size, size)[0] - 900 / 1100) < 0.1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = dict(connected(links).collect())
    assert roots == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def cut(texts: list) -> list[tuple]:
    words, first, out = [blank_words(t) for t in texts], {}, []
    for k, w in enumerate(words):
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at:at + 50]), k)
    for k, w in enumerate(words):
        gone = set()
        for at in range(len(w) - 49):
            if first[tuple(w[at:at + 50])] < k:
                gone.update(range(at, at + 50))
        left = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((k, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("strings", [1000, 2])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, strings):
    monkeypatch.setattr(repeated_passages, "BUCKET_STRINGS", strings)
    passage = prose(3, 70)
    texts = [f"{prose(k, 30)} {passage} \n {prose(k + 50, 20)}" for k in range(8)]
    texts += [passage, " ".join(passage.split()[:50]), " ".join(passage.split()[:49]), prose(9, 60) * 2, *ODD, "a " * 300, "a " * 400]
    left = repeated_passages.remove_repeats(documents(spark, texts), joined=True)
    assert sorted(tuple(r) for r in left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256)).collect()) == cut(texts)


def test_cut_documents_keep_their_columns_and_spacing(spark):
    passage = prose(3, 60)
    docs = documents(spark, [passage, f"a\n\nb {passage} c", passage, None])
    got = {r.doc_id: r for r in repeated_passages.cut_repeats(docs).collect()}
    assert set(got) == {0, 1, 3} and got[1].text == "a\n\nb\nc" and got[1].n_chars == 6
    assert got[0] == docs.first() and list(got[0].asDict()) == docs.columns
    assert repeated_passages.cut_repeats(docs.limit(0)).count() == 0
