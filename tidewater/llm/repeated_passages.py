"""Removal of passages that an earlier document already has.

A window is 50 consecutive words.  The minimiser of a window is the smallest
hash among its 16-word parts, so neighbouring windows mostly share it and
equal windows always do.  Consecutive windows with one minimiser travel as
one packed string (a super-k-mer) to the minimiser's bucket, where sorting
brings equal windows together and tells which document has them first.

*   Minimisers that only one document has cannot hold a repeated window.
    They are found from light rows and their text never travels.
*   A bucket with very many strings is split by document.  Each part settles
    its own repeats, and the windows that are first in their part, few for a
    common passage, meet once more by window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import materialize, ship_by_value
from tidewater.llm.arrow_text import blocks, mix, powers, text_buffer, word_hashes, word_spans
from tidewater.sources.tables import read_table

WINDOW_WORDS = 50
MINIMISER_WORDS = 16
#: Strings that one part of a bucket holds on average; larger buckets are split.
BUCKET_STRINGS = 1_000
_BASES = (0xA24BAED4963EE407, 0x9FB21C651E98DF25)


def window_hashes(hashes: np.ndarray, width: int, base: int = _BASES[0]) -> np.ndarray:
    """Hash of every ``width`` consecutive word hashes."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(base, n), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * powers(pow(base, -1, 1 << 64), n - width + 1))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def _within(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row of every word, and the words at which a window of ``width`` words of one row starts."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return row, np.flatnonzero(first[row + 1] - np.arange(len(row)) >= width)


def _minimisers(batches):
    """Runs of windows with one minimiser: ``doc_id, minimiser, start, n``."""
    for block in blocks(batches, "text"):
        data, offsets = text_buffer(block.column("text"))
        starts, ends, first = word_spans(data, offsets)
        row, at = _within(first, WINDOW_WORDS)
        if not len(at):
            continue
        parts = window_hashes(word_hashes(data, starts, ends), MINIMISER_WORDS)
        least = sliding_minimum(parts, WINDOW_WORDS - MINIMISER_WORDS + 1)[at]
        turn = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (row[at[1:]] != row[at[:-1]])]))
        yield pa.RecordBatch.from_pydict({
            "doc_id": block.column("doc_id").take(pa.array(row[at[turn]])),
            "minimiser": least[turn].view(np.int64),
            "start": at[turn] - first[row[at[turn]]],
            "n": np.diff(np.append(turn, len(at)))})


def _strings(batches):
    """The packed strings of a document's listed runs."""
    for block in blocks(batches, "text"):
        data, offsets = text_buffer(block.column("text"))
        starts, ends, first = word_spans(data, offsets)
        runs = block.column("runs")
        row = np.repeat(np.arange(block.num_rows), runs.value_lengths().to_numpy())
        fields = runs.flatten()
        start, n = (fields.field(name).to_numpy() for name in ("start", "n"))
        low, high = starts[first[row] + start], ends[first[row] + start + n + WINDOW_WORDS - 2]
        raw = data.tobytes()
        yield pa.RecordBatch.from_pydict({
            "minimiser": fields.field("minimiser"), "part": fields.field("part"), "parts": fields.field("parts"),
            "doc_id": block.column("doc_id").take(pa.array(row)), "start": start,
            "words": pa.array([raw[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())})


def _whole_buckets(batches):
    """Regroup sorted batches so that no bucket part is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column("minimiser").to_numpy(), batch.column("part").to_numpy()
        turns = np.flatnonzero((key[0][1:] != key[0][:-1]) | (key[1][1:] != key[1][:-1])) + 1
        if held and len(batch):
            last = held[-1]
            if (last.column("minimiser")[-1], last.column("part")[-1]) != (batch.column("minimiser")[0],
                                                                          batch.column("part")[0]):
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
        if len(turns):
            yield pa.Table.from_batches([*held, batch.slice(0, turns[-1])]).combine_chunks()
            held = [batch.slice(turns[-1])]
        elif len(batch):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _repeats(batches):
    """Windows of a bucket that a smaller document has, and the first ones where the bucket has more parts."""
    for table in _whole_buckets(batches):
        data, offsets = text_buffer(table.column("words").cast(pa.large_binary()).cast(pa.large_string()))
        starts, ends, first = word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends)
        row, at = _within(first, WINDOW_WORDS)
        low, high = (window_hashes(hashes, WINDOW_WORDS, base)[at] for base in _BASES)
        row, start = row[at], at - first[row[at]]
        doc, begin, parts = (table.column(c).to_numpy() for c in ("doc_id", "start", "parts"))
        bucket = np.cumsum(np.concatenate([[0], np.diff(table.column("part").to_numpy()) != 0])
                           | np.concatenate([[0], np.diff(table.column("minimiser").to_numpy()) != 0]))
        order = np.lexsort((doc[row], high, low, bucket[row]))
        same = lambda x: x[order[1:]] == x[order[:-1]]
        new = np.concatenate([[True], ~(same(low) & same(high) & same(bucket[row]))])
        owner = doc[row[order]][np.flatnonzero(new)][np.cumsum(new) - 1]
        repeated = np.zeros(len(row), bool)
        repeated[order] = doc[row[order]] > owner
        # Neighbouring repeated windows of a string leave as one row.
        follows = np.concatenate([[False], repeated[1:] & repeated[:-1] & (row[1:] == row[:-1])])
        heads = np.flatnonzero(repeated & ~follows)
        length = np.add.reduceat(repeated.astype(np.int64), heads) if len(heads) else np.zeros(0, np.int64)
        loose = np.flatnonzero(~repeated & (parts[row] > 1))
        shown = np.concatenate([heads, loose])
        blank = np.zeros(len(heads), np.int64)
        yield pa.RecordBatch.from_pydict({
            "doc_id": doc[row[shown]], "at": (begin[row] + start)[shown],
            "n": np.concatenate([length, np.ones(len(loose), np.int64)]), "repeated": repeated[shown],
            "low": np.concatenate([blank, low[loose].view(np.int64)]),
            "high": np.concatenate([blank, high[loose].view(np.int64)])})


def _without(batches, joined: bool):
    """Texts without the words that the listed windows cover."""
    for block in blocks(batches, "text"):
        data, offsets = text_buffer(block.column("text"))
        starts, ends, first = word_spans(data, offsets)
        windows = block.column("windows")
        row = np.repeat(np.arange(block.num_rows), pc.fill_null(windows.value_lengths(), 0).to_numpy())
        at, n = (windows.flatten().field(c).to_numpy() for c in ("at", "n"))
        at = first[row] + at
        covered = np.zeros(len(starts) + 1, np.int64)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + n + WINDOW_WORDS - 1, -1)
        gone = np.cumsum(covered)[:-1] > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        n_removed = removed[first[1:]] - removed[first[:-1]]
        raw, texts = data.tobytes(), []
        for k, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
            whole = raw[offsets[k]:offsets[k + 1]]
            if joined:
                texts.append(b" ".join(raw[x:y] for x, y in zip(starts[a:b][~gone[a:b]].tolist(),
                                                                ends[a:b][~gone[a:b]].tolist()))
                             if n_removed[k] else b" ".join(whole.split()))
            elif n_removed[k]:
                keep = np.flatnonzero(~gone[a:b]) + a
                turn = np.flatnonzero(np.diff(keep) > 1) + 1    # runs of kept words, with the space between them
                texts.append(b"\n".join(raw[starts[run[0]]:ends[run[-1]]] for run in np.split(keep, turn) if len(run)))
            else:
                texts.append(whole)
        yield pa.RecordBatch.from_pydict({
            "doc_id": block.column("doc_id"), "n_words": np.diff(first), "n_removed": n_removed,
            "text": pa.array(texts, pa.binary()).cast(pa.string()), "rest": block.column("rest")})


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", joined: bool = False,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, n_words, n_removed, text, rest`` for every row of ``docs``.

    A word goes if a window that covers it also starts in a document with a
    smaller id; all windows are judged on the texts as they came.  What is
    left keeps its white space, with a line break at each cut, or has its
    words joined by one space if ``joined``.  A null text has no words and
    becomes empty.  Rows without an id stay whole; rows that repeat an id must
    repeat its text and are no repeats of each other.  ``rest`` holds the
    columns named in ``carry``.
    """
    doc_id = F.col(key).cast("long").alias("doc_id")
    named = docs.select(doc_id, F.col(text).alias("text")).where("doc_id is not null")
    runs = materialize(named.mapInArrow(_minimisers, "doc_id long, minimiser long, start long, n long"), "runs")
    shared = (runs.groupBy("minimiser").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                            F.count("*").alias("strings")).where("first < last")
              .select("minimiser", F.ceil(F.col("strings") / BUCKET_STRINGS).alias("parts")))
    listed = (runs.join(shared, "minimiser")
              .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
              .groupBy("doc_id").agg(F.collect_set(F.struct("minimiser", "part", "parts", "start", "n")).alias("runs")))
    strings = named.join(listed, "doc_id").mapInArrow(
        _strings, "minimiser long, part long, parts long, doc_id long, start long, words binary")
    buckets = (strings.repartition("minimiser", "part").sortWithinPartitions("minimiser", "part")
               .mapInArrow(_repeats, "doc_id long, at long, n long, repeated boolean, low long, high long"))
    seen = materialize(buckets, "windows")
    first = seen.where("not repeated").groupBy("low", "high").agg(F.min("doc_id").alias("first"))
    split = seen.join(first, ["low", "high"]).where("not repeated and doc_id > first")
    windows = (seen.where("repeated").select("doc_id", "at", "n").union(split.select("doc_id", "at", "n"))
               .groupBy("doc_id").agg(F.collect_set(F.struct("at", "n")).alias("windows")))
    rest = F.struct(*(F.col(c) for c in carry)) if carry else F.struct(F.lit(0))
    rows = docs.select(doc_id, F.col(text).alias("text"), rest.alias("rest")).join(windows, "doc_id", "left")
    kind = rows.schema["rest"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _without(batches, joined),
                           f"doc_id long, n_words long, n_removed long, text string, rest {kind}")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with shortened texts; a document of which nothing is left goes."""
    others = tuple(c for c in docs.columns if c != "text")
    cut = remove_repeats(docs, carry=others).where("n_removed = 0 or text <> ''")
    columns = {c: F.col(f"rest.`{c}`") for c in others} | {"text": F.col("text")}
    if "n_chars" in others:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(columns["n_chars"])
    return cut.select(*(columns[c].cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated passages: word counts and a digest of the kept words."""
    kept = remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]), joined=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


ship_by_value(__name__)
