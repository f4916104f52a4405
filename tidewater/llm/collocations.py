"""Phrases whose words belong together, from counts kept in weighted acyclic automata.

1.  Every block of text becomes a count transducer: from its start state, a
    path of word arcs spells a phrase, and the weight of the last arc is how
    often the phrase occurs.  It is built level by level from the block's
    sorted phrases, so phrases with a common beginning share its states.
2.  Transducers are cut at common boundaries into ranges of prefixes, and
    those of one range are united: equal paths merge and weights add up.
    A frequent first word is split over many ranges by the words after it.
3.  A phrase is looked up in the united counts by its parts, shorter phrases
    first, which gives its score and spelling.

Arcs carry 64-bit hashes of words, and spellings travel with first words only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import materialize, ship_by_value
from tidewater.llm.arrow_text import LOWER, blocks, text_buffer, word_hashes, word_spans
from tidewater.sources.tables import read_table

LONGEST, LEAST_COUNT, TOP = 3, 10, 2000
#: A phrase is part of a longer one that makes up this share of its occurrences, in percent.
COVERED = 50
SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
#: Bytes that end a piece of text, and those that part words within it.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
BLANKS = np.isin(np.arange(256), list(b" \t"))
#: Text in one transducer before it is cut, and ranges per shuffle partition.
BLOCK_BYTES, RANGES = 8 << 20, 4
#: Texts and places in each that the boundaries of ranges are drawn from, per range.
SAMPLED_TEXTS, SAMPLED_PLACES = 2, 50
#: Bits of a phrase's first, second and later word hashes in its place among all phrases.
PLACE_BITS = (32, 20, 12)

#: A level of a transducer: for each arc the arc before it, its word and its weight.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def word_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word of all texts: its hash, its row, how many words its piece has from there on, first byte and end.

    A-Z count as lower case.  The last value is the buffer that the bytes are in.
    """
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, BREAKS | BLANKS)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    piece = np.cumsum(BREAKS[data], dtype=np.int64)[starts] + row      # a new row is a new piece
    last = np.flatnonzero(np.append(np.diff(piece) != 0, True)) if len(piece) else np.zeros(0, np.int64)
    room = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(starts)) + 1
    return word_hashes(data, starts, ends), row, room, np.column_stack([starts, ends]), data


def place(*words: np.ndarray) -> np.ndarray:
    """A number that rises with the hashes of a phrase's words, first word first."""
    out, left = np.uint64(0), 64
    for hashes, bits in zip(words, PLACE_BITS):
        left -= bits
        out = out | (hashes >> np.uint64(64 - bits) << np.uint64(left))
    return out


def count_phrases(words: np.ndarray, room: np.ndarray, longest: int = LONGEST) -> tuple[list[Level], np.ndarray]:
    """The transducer of a text's phrases, and where each first word occurs first."""
    names, word = np.unique(words, return_inverse=True)
    at, before, levels, seen = np.arange(len(words)), np.zeros(len(words), np.int64), [], None
    for k in range(longest):
        fits = room[at] > k
        at, before = at[fits], before[fits]
        arcs, first, arc, times = np.unique(before * max(len(names), 1) + word[at + k], return_index=True,
                                            return_inverse=True, return_counts=True)
        seen = first if seen is None else seen
        before, label = np.divmod(arcs, max(len(names), 1))
        levels.append((before, names[label] if len(names) else words, times))
        before = arc
    return levels, seen


def unite(labels: list[np.ndarray], weights: list[np.ndarray], fans: list[np.ndarray]) -> tuple[list[Level], np.ndarray]:
    """One transducer for several whose levels are put one after the other, and the merged arc of each first word.

    ``fans`` holds how many arcs follow each arc of a level.
    """
    before, levels, first = np.zeros(len(labels[0]), np.int64), [], None
    for k, (label, weight) in enumerate(zip(labels, weights)):
        names, word = np.unique(label, return_inverse=True)
        arcs, arc = np.unique(before * max(len(names), 1) + word, return_inverse=True)
        total = np.zeros(len(arcs), np.int64)
        np.add.at(total, arc, weight)
        first = arc if first is None else first
        levels.append((arcs // max(len(names), 1), names[arcs % max(len(names), 1)] if len(names) else label, total))
        if k + 1 < len(labels):
            before = np.repeat(arc, fans[k])
    return levels, first


def spelled(levels: list[Level], k: int, arcs: np.ndarray) -> np.ndarray:
    """The words on the paths that end with ``arcs`` of level ``k``, a row for each."""
    path = []
    for before, label, _ in levels[k::-1]:
        path.append(label[arcs])
        arcs = before[arcs]
    return np.column_stack(path[::-1])


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values), kind))


def _cut(levels: list[Level], bounds: np.ndarray):
    """``range, slices, weights`` of the parts of a transducer between boundaries.

    A path may start in an earlier range than it ends in.  Both parts then have its beginning, and the weight of an
    arc stays with the range of its own phrase.
    """
    edges = []
    for k, (before, label, _) in enumerate(levels):
        of = place(*spelled(levels, k, np.arange(len(label))).T)
        edges.append(np.concatenate([[0], np.searchsorted(of, bounds), [len(label)]]))
    for r in range(len(bounds) + 1):
        parts, weights, low, high = [], [], 0, 0
        for k in range(len(levels) - 1, -1, -1):
            before, _, weight = levels[k]
            own = slice(edges[k][r], edges[k][r + 1])
            if high > low:     # what the longer phrases start with
                low, high = (min(low, own.start), max(high, own.stop)) if own.stop > own.start else (low, high)
            else:
                low, high = own.start, own.stop
            parts.append(slice(low, high))
            mine = np.zeros(high - low, np.int64)
            if own.stop > own.start:
                mine[own.start - low:own.stop - low] = weight[own]
            weights.append(mine)
            if high > low and k:
                low, high = int(before[low]), int(before[high - 1]) + 1
        if parts[-1].stop > parts[-1].start:
            yield r, parts[::-1], weights[::-1]


def _transducers(bounds: np.ndarray, longest: int):
    def build(batches):
        for block in blocks(batches, "text", BLOCK_BYTES):
            words, row, room, spans, data = word_runs(block.column("text"))
            codes = block.column("lang").dictionary_encode()
            of_word = codes.indices.to_numpy()[row]
            by_language = np.argsort(of_word, kind="stable")
            edges = np.searchsorted(of_word[by_language], np.arange(len(codes.dictionary) + 1))
            for lang, a, b in zip(codes.dictionary.to_pylist(), edges, edges[1:]):
                if a == b:
                    continue
                own = by_language[a:b]
                levels, seen = count_phrases(words[own], room[own], longest)
                text = [bytes(data[a:b]).decode("utf-8", "replace") for a, b in spans[own[seen]]]
                parts = list(_cut(levels, bounds))
                columns = {"lang": [lang] * len(parts), "range": pa.array([r for r, *_ in parts], pa.int32()),
                           "words": [text[p[0]] for _, p, _ in parts]}
                for k, level in enumerate(levels):
                    columns[f"labels{k}"] = _lists([level[1][p[k]].view(np.int64) for _, p, _ in parts], pa.int64())
                    columns[f"weights{k}"] = _lists([w[k] for *_, w in parts], pa.int32())
                    if k + 1 < longest:
                        columns[f"fans{k}"] = _lists([_fan(levels[k + 1][0], p[k], p[k + 1]) for _, p, _ in parts], pa.int32())
                yield pa.RecordBatch.from_pydict(columns)
    return build


def _fan(before: np.ndarray, arcs: slice, following: slice) -> np.ndarray:
    """How many of the ``following`` arcs come after each of ``arcs``."""
    return np.bincount(before[following] - arcs.start, minlength=arcs.stop - arcs.start)


def _united(least: int, longest: int):
    def unite_range(key, table):
        """``lang, path, text, n``: all words counted together (an empty path), and every phrase that is frequent."""
        flat = lambda name: table.column(name).combine_chunks().flatten()
        numbers = lambda name: flat(name).to_numpy(zero_copy_only=False)
        levels, first = unite([numbers(f"labels{k}").view(np.uint64) for k in range(longest)],
                              [numbers(f"weights{k}") for k in range(longest)], [numbers(f"fans{k}") for k in range(longest - 1)])
        one = np.zeros(len(levels[0][1]), np.int64)
        one[first] = np.arange(len(first))     # any spelling of a word will do
        out = [([[]], [None], [int(levels[0][2].sum())])]
        for k, (_, _, weight) in enumerate(levels):
            often = np.flatnonzero(weight >= least)
            out.append((spelled(levels, k, often).view(np.int64).tolist(),
                        flat("words").take(pa.array(one[often])).to_pylist() if not k else [None] * len(often), weight[often].tolist()))
        path, text, n = (sum(x, []) for x in zip(*out))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(n), pa.string()), "path": pa.array(path, pa.list_(pa.int64())),
                         "text": pa.array(text, pa.string()), "n": pa.array(n, pa.int64())})
    return unite_range


def _boundaries(docs: DataFrame, longest: int) -> np.ndarray:
    """Places that cut the phrases of ``docs`` into ranges of about equal size.

    They are drawn from a sample, which only decides how even the ranges are.
    """
    rows = docs.count()
    ranges = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not rows:
        return np.zeros(0, np.uint64)

    def draw(batches):
        for block in blocks(batches, "text"):
            words, row, room, *_ = word_runs(block.column("text"))
            first = np.searchsorted(row, np.arange(block.num_rows + 1))
            for a, b in zip(first, first[1:]):
                at = np.unique(np.linspace(a, b - 1, SAMPLED_PLACES).astype(np.int64)) if b > a else []
                following = [np.where(room[at] > k, words[np.minimum(at + k, len(words) - 1)], np.uint64(0)) for k in range(longest)] if len(at) else []
                if following:
                    yield pa.RecordBatch.from_pydict({"place": place(*following).view(np.int64), "weight": np.full(len(at), (b - a) / len(at))})

    drawn = (docs.sample(min(1.0, SAMPLED_TEXTS * ranges / rows), 1).select("text")
             .mapInArrow(draw, "place long, weight double").toArrow())
    places, weight = drawn.column("place").to_numpy().view(np.uint64), drawn.column("weight").to_numpy()
    if not len(places):
        return np.zeros(0, np.uint64)
    order = np.argsort(places)
    total = np.cumsum(weight[order])
    return np.unique(places[order][np.searchsorted(total, total[-1] * np.arange(1, ranges) / ranges)])


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``lang, path, text, n`` of every phrase of up to ``longest`` words that ``lang, text`` has ``least`` times.

    ``path`` holds the hashes of the words and ``text`` the spelling of single words.  Rows with an empty path count
    all words, some of them each.
    """
    fields = [f"labels{k} array<long>, weights{k} array<int>" + f", fans{k} array<int>" * (k + 1 < longest) for k in range(longest)]
    return (docs.select("lang", "text").mapInArrow(_transducers(_boundaries(docs, longest), longest),
                                                   "lang string, range int, words array<string>, " + ", ".join(fields))
            .groupBy("lang", "range").applyInArrow(_united(least, longest), "lang string, path array<long>, text string, n long"))


def score(a: Column, left: Column, right: Column) -> Column:
    """``a * a / (left * right)`` in whole millionths, exact for counts of up to 15 digits."""
    exact = lambda c: c.cast("decimal(16,0)")
    return F.call_function("div", (exact(a) * exact(a)).cast("decimal(31,0)") * F.lit(SCALE).cast("decimal(7,0)"), exact(left) * exact(right))


def scored_phrases(counts: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``lang, path, text, a, l, r, score`` of the phrases of two words and more, by their weakest cut.

    Shorter phrases come first, as the parts of a phrase give its spelling and the counts it is compared with.
    """
    known = counts.where(F.size("path") == 1).select("lang", "path", "text", "n")
    done = None
    for size in range(2, longest + 1):
        part = lambda name: known.select("lang", F.col("path").alias(name), F.col("text").alias(f"{name}_text"), F.col("n").alias(f"{name}_n"))
        cuts = (counts.where(F.size("path") == size).select("lang", "path", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.lit(size - 1))).alias("k"))
                .withColumn("first", F.slice("path", F.lit(1), F.col("k"))).withColumn("rest", F.slice("path", F.col("k") + 1, F.lit(size))))
        found = cuts.join(part("first"), ["lang", "first"]).join(part("rest"), ["lang", "rest"])
        weakest = F.min(F.struct(score(F.col("a"), F.col("first_n"), F.col("rest_n")).alias("score"), "k",
                                 F.col("first_n").alias("l"), F.col("rest_n").alias("r")))
        phrases = materialize(found.groupBy("lang", "path").agg(
            F.first("a").alias("a"), F.first(F.concat_ws(" ", "first_text", "rest_text")).alias("text"), weakest.alias("cut"))
            .select("lang", "path", "text", "a", "cut.l", "cut.r", "cut.score"), "phrases")
        known = known.union(phrases.select("lang", "path", "text", F.col("a").alias("n")))
        done = phrases if done is None else done.union(phrases)
    return done


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language of ``lang, text``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts of its weakest cut do, and ``n``
    the number of words of the language.  A phrase that mostly occurs in a longer one is left out.  Phrases do not
    reach over punctuation or line ends.  A null text is empty, a null language ``und``; repeated rows count again.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = materialize(phrase_counts(docs, least, longest), "counts")
    total = counts.where(F.size("path") == 0).groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = scored_phrases(counts, longest)
    size = F.size("path")
    inside = (phrases.where(size > 2).select("lang", F.col("a").alias("longer"), F.col("path").alias("whole"), F.explode(
        F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
            F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("path", at, n))))).alias("path"))
        .groupBy("lang", "path").agg(F.max("longer").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    return (phrases.join(inside, ["lang", "path"], "left").where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True)))
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(total, "lang").select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents", ["lang", "text"]))


ship_by_value(__name__)
