"""Document quality by co-training of a text view and a metadata view.

Two logistic classifiers see different sides of a document: one its text, by
characters, words and repetition, one its source, language and length.  In every round
each looks at all documents that were not fitted on, and hands its most
confident judgements to the other as labels.  Both are then calibrated on labelled documents kept aside,
and their log-odds, weighted by that calibration, add up to the score.

The labelled documents that the classifiers start from are a bounded sample,
taken by a hash of id and text, so the scores do not depend on how a table is
partitioned.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import ship_by_value
from tidewater.llm.arrow_text import LOWER, blocks, mix, text_buffer, word_hashes, word_spans
from tidewater.sources.tables import read_table

#: Labelled documents that the classifiers are fitted on, at most.
SAMPLE_ROWS = 10_000
ROUNDS = 5
#: Unlabelled documents that a view hands over in a round.
HANDED_OVER = 200
#: Least probability of a judgement that is handed over.
CONFIDENT = 0.95
META_BUCKETS = 64
WORD_BUCKETS = 256
#: Byte values, hashed words, and the two shares of ``repetition``.
TEXT_WIDTH = 256 + WORD_BUCKETS + 2


def repetition(hashes: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
    """Shares of each row's words that stand in a repeated window of three words, and that repeat an earlier word."""
    words = np.maximum(np.bincount(row, minlength=n_rows), 1)
    own = mix(~row.astype(np.uint64))      # equal words of two rows stay apart
    _, first = np.unique(hashes ^ own, return_index=True)
    again = np.ones(len(row), bool)
    again[first] = False
    inside = np.zeros(len(row), bool)
    starts = np.flatnonzero(row[:-2] == row[2:])
    windows = mix(mix(hashes[starts] ^ own[starts]) + hashes[starts + 1]) + hashes[starts + 2]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    for k in range(3):
        inside[starts[times[which] > 1] + k] = True
    return np.column_stack([np.bincount(row[x], minlength=n_rows) / words for x in (inside, again)])


def text_view(texts: pa.Array) -> np.ndarray:
    """Shares of every byte value and hashed word in each text, on a root scale, and its ``repetition``."""
    data, offsets = text_buffer(texts)
    n_rows = len(offsets) - 1
    counts = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets, offsets[1:])]).reshape(-1, 256)
    starts, ends, first = word_spans(data, offsets)
    hashes, row = word_hashes(LOWER[data], starts, ends), np.repeat(np.arange(n_rows), np.diff(first))
    slots = row * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    words = np.bincount(slots, minlength=n_rows * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
    shares = [np.sqrt(c / np.maximum(c.sum(axis=1, keepdims=True), 1)) for c in (counts, words)]
    return np.column_stack([*shares, repetition(hashes, row, n_rows)]).astype(np.float32)


def meta_view(batch: pa.RecordBatch) -> np.ndarray:
    """Hashed source and language, and the length on a log scale."""
    out = np.zeros((batch.num_rows, META_BUCKETS + 1), np.float32)
    for name in ("source", "lang"):
        slots = [zlib.crc32(f"{name}={x}".encode()) % META_BUCKETS for x in batch.column(name).to_pylist()]
        out[np.arange(len(slots)), slots] = 1
    length = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    out[:, -1] = np.log1p(length) / 10
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights and, last, the intercept, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        w -= np.linalg.solve(hessian, x.T @ (p - y) + penalty * w)
    return w


def log_odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


def _most_sure(weights: list[np.ndarray], used: set[int]):
    """Per task the most confident judgements of documents not ``used``, for each view as teacher and each verdict.

    A row has the teacher's log-odds and what the other view, the student, sees.
    """
    def choose(batches):
        best = {}
        for block in blocks(batches, "text"):
            place, views = block.column("place").to_numpy(), [text_view(block.column("text")), meta_view(block)]
            free = ~np.isin(place, np.fromiter(used, np.int64, len(used)))
            for teacher in (0, 1):
                odds = np.round(log_odds(views[teacher], weights[teacher]), 6)
                for verdict in (True, False):
                    sure = np.flatnonzero(free & ((odds > 0) == verdict) & (np.abs(odds) >= np.log(CONFIDENT / (1 - CONFIDENT))))
                    old = best.get((teacher, verdict), (np.zeros(0), np.zeros(0, np.int64), views[1 - teacher][:0]))
                    new = [np.concatenate(x) for x in zip(old, (odds[sure], place[sure], views[1 - teacher][sure]))]
                    keep = np.lexsort([new[1], -np.abs(new[0])])
                    first = np.append(True, np.diff(new[0][keep]) != 0) if len(keep) else []     # copies are judged alike: one is enough
                    best[teacher, verdict] = tuple(x[keep[first][:HANDED_OVER // 2]] for x in new)
        for (teacher, verdict), (odds, place, seen) in best.items():
            yield pa.RecordBatch.from_pydict({
                "teacher": np.full(len(odds), teacher, np.int64), "verdict": np.full(len(odds), verdict), "odds": odds, "place": place,
                "seen": _as_list(seen)})
    return choose


def cotrain(labelled: list[np.ndarray], y: np.ndarray, docs: DataFrame, used: set[int]) -> list[np.ndarray]:
    """Weights of both views, with each view's calibration multiplied in.

    ``labelled`` holds a feature table per view.  ``docs`` are all documents with their ``place`` in hash order;
    those whose place is in ``used`` teach nothing more.
    """
    aside = np.arange(len(y)) % 5 == 0
    if len(np.unique(y[aside])) < 2 or len(np.unique(y[~aside])) < 2:    # nothing to tell apart
        share = (y.sum() + 1) / (len(y) + 2)
        return [np.append(np.zeros(v.shape[1]), np.log(share / (1 - share)) / 2) for v in labelled]
    known = [[v[~aside], y[~aside]] for v in labelled]
    # Both verdicts in equal numbers, or a frequent class would drown the other.
    order = Window.partitionBy("teacher", "verdict").orderBy(F.desc(F.abs("odds")), "place")
    for _ in range(ROUNDS):
        views = [fit_logistic(*k) for k in known]
        sure = (docs.mapInArrow(_most_sure(views, used), "teacher long, verdict boolean, odds double, place long, seen array<float>")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= HANDED_OVER // 2).toArrow()
                .sort_by([(c, "ascending") for c in ("teacher", "verdict", "rank")]))
        if not sure.num_rows:
            break
        teacher, verdict = sure.column("teacher").to_numpy(), sure.column("verdict").to_numpy()
        used = used.union(sure.column("place").to_pylist())
        for k in (0, 1):
            seen = sure.column("seen").filter(pa.array(teacher == 1 - k)).combine_chunks().flatten()
            known[k] = [np.concatenate([known[k][0], np.array(seen, np.float32).reshape(-1, known[k][0].shape[1])]),
                        np.concatenate([known[k][1], verdict[teacher == 1 - k].astype(float)])]
    views = [fit_logistic(*k) for k in known]
    scale = fit_logistic(np.column_stack([log_odds(v[aside], w) for v, w in zip(labelled, views)]), y[aside], 0.1)
    return [np.append(w[:-1] * s, w[-1] * s + scale[-1] / 2) for w, s in zip(views, scale)]


def _as_list(table: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1]).cast(pa.list_(pa.float32()))


def _features(batches):
    for block in blocks(batches, "text"):
        yield pa.RecordBatch.from_pydict({"label": block.column("label"), "place": block.column("place"),
                                          "text": _as_list(text_view(block.column("text"))), "meta": _as_list(meta_view(block))})


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """``doc_id, score, text_score, meta_score, kept`` for every row of ``doc_id, text, lang, source``.

    ``labels`` has ``doc_id`` and a 0/1 column.  ``score`` is the probability
    of a 1 and ``kept`` means at least a half.  Nulls are values of their own;
    without labels of both kinds all scores are the share of ones.
    """
    docs = docs.select("doc_id", "text", "lang", "source")
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    placed = docs.select(F.xxhash64("doc_id", "text").alias("place"), "doc_id", "text", "lang", "source")
    # At most SAMPLE_ROWS ids, so they can go to every task.
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    rows = placed.join(F.broadcast(drawn), "doc_id").select("label", "place", "text", "lang", "source").mapInArrow(
        _features, "label double, place long, text array<float>, meta array<float>").toArrow().sort_by("place")
    table = lambda c, width: np.array(rows.column(c).combine_chunks().flatten(), np.float32).reshape(-1, width)
    text_weights, meta_weights = cotrain([table("text", TEXT_WIDTH), table("meta", META_BUCKETS + 1)], rows.column("label").to_numpy(),
                                         placed.drop("doc_id"), set(rows.column("place").to_pylist()))

    def score(batches):
        chance = lambda odds: 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        for block in blocks(batches, "text"):
            text = log_odds(text_view(block.column("text")), text_weights)
            meta = log_odds(meta_view(block), meta_weights)
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"), "score": chance(text + meta), "text_score": chance(text),
                "meta_score": chance(meta), "kept": text + meta >= 0})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, f"doc_id {kind}, score double, text_score double, meta_score double, kept boolean")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


ship_by_value(__name__)
