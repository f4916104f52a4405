"""Token files, phrases and whitened vectors against plain Python and numpy."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from made_up import ASCII_LOWER, ODD, documents, prose
from tidewater.llm import collocations, token_files, whitening


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "READ_TOKENS", 50)      # several reads of a file
    coder = Tokenizer.from_file(token_files.default_vocabulary())
    texts = [*ODD, "It's\ta b c\n\n<|endoftext|>d́ ́", prose(1, 300), " " * 100_000 + "x", prose(1, 300)]
    docs = documents(spark, texts)
    more = docs.where("doc_id in (3, 5)").union(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))
    token_files.write_tokens(docs.union(more), token_files.default_vocabulary(), str(tmp_path / "tokens"))
    got = sorted(token_files.read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *sorted([*range(len(texts)), 3, 5])]
    place = 0
    for r in got:
        ids = coder.encode(texts[4 if r.doc_id is None else r.doc_id] or "", add_special_tokens=False).ids + [token_files.END_OF_DOCUMENT]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (place, len(ids), ids)
        place += len(ids)
    token_files.write_tokens(docs.limit(0), token_files.default_vocabulary(), str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_known_words_are_forgotten_when_there_are_too_many(monkeypatch):
    with open(token_files.default_vocabulary(), encoding="utf-8") as file:
        vocabulary = file.read()
    texts = [prose(k, 50) for k in range(20)]
    whole = token_files.WordEncoder(vocabulary).encode(texts)
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 60)
    coder = token_files.WordEncoder(vocabulary)
    assert [coder.encode([text])[0] for text in texts] == whole


def best_phrases(table: list[tuple], top: int) -> list[tuple]:
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in table:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= 10}
        longer = Counter()
        for p, a in often.items():
            for part in (p[:2], p[1:]):
                longer[part] = max(longer[part], a if len(p) == 3 else 0)
        ranked = []
        for p, a in often.items():
            if 100 * longer[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, k + 1, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 2000)      # many transducers to unite
    rng = random.Random(3)
    words = ["the", "a", "New", "york", "times", "é", "é\x01", "zero gap", "x-y"]
    # One word opens most phrases, so its range has to be split.
    texts = [" ".join(rng.choices(words, [30, 5, 4, 4, 3, 2, 2, 2, 2], k=200)) + rng.choice([". ", "\n", "!a", ",,"]) + "new YORK times" for _ in range(60)]
    table = [(k, text, [None, "aa", "bb"][k % 3], None, 0, "clash", None) for k, text in enumerate([*texts, *ODD, texts[0]])]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, rank long, score string, n string")
    for top in (2000, 7):
        got = sorted(tuple(r) for r in collocations.collocations(docs, top).collect())
        assert got == best_phrases([(lang, text) for _, text, lang, *_ in table], top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 123_456_789_012_345, 987_654_321_098_765, 123_456_789_012_347
    got = spark.range(1).select(collocations.score(*(F.lit(x) for x in (a, left, right))).alias("score")).first().score
    assert got == 1_000_000 * a * a // (left * right)


def whitened(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    whole = np.floor(64 * vectors).astype(int) + 1_000_000
    fitted = np.unique(whole, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    k = min(whitening.COMPONENTS, vectors.shape[1])
    return (np.abs((whole - sums / n) @ axes[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])), values[::-1][:k] / values.sum(),
            ((n * whole - sums) ** 2).sum(axis=1))


@pytest.mark.parametrize("size", [5, 40])
def test_whitened_vectors_equal_a_direct_solution(spark, size):
    rng = np.random.default_rng(size)
    vectors = rng.standard_normal((300, size)) * np.linspace(1, 3, size)
    vectors[50:90] = vectors[3]          # copies count once in the fit
    odd = [None, [], [None] * size, [float("nan")] + [0.0] * (size - 1), [float("inf")] * size, [1.0]]
    table = [(k, v, 0, "clash") for k, v in enumerate([*vectors.tolist(), *odd])]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, n int, component string")
    got = sorted(whitening.whiten(df).collect())
    places, explained, deviation = whitened(vectors)
    k = places.shape[1]
    assert [(r.vec_id, r.component) for r in got] == [(i, c + 1) for i in range(300) for c in range(k)]
    assert np.allclose(np.abs([r.whitened for r in got]).reshape(300, k), places, atol=1e-6)
    assert np.allclose([r.explained for r in got[:k]], explained, rtol=1e-9) and got[0].identity_error < 1e-9
    assert [r.deviation for r in got[::k]] == deviation.tolist()


def test_vectors_without_spread_have_no_components(spark):
    df = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(4)], "vec_id long, embedding array<float>")
    for rows in (df, df.limit(0), df.limit(1)):
        assert whitening.whiten(rows).collect() == []
    line = spark.createDataFrame([(k, [float(k), 2.0 * k]) for k in range(9)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def test_leading_components_of_a_large_matrix():
    rng = np.random.default_rng(7)
    rows = rng.standard_normal((2000, 300))
    matrix = rows.T @ rows / 2000
    values, axes = whitening.leading_components(lambda block: matrix @ block, 300, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-12)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-12
