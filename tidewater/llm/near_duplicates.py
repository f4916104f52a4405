"""Groups of near-duplicate documents, found with SetSketch registers.

A document is the set of its word shingles.  Its sketch holds, per register,
the smallest of the exponentially distributed values that the register's hash
gives the shingles, truncated to exponentially spaced steps: one byte, and
the elementwise maximum of two sketches is the sketch of the union.

1.  Documents with equal sets are one text; the smallest id stands for them.
2.  Bands of registers are bucket keys.  Every text in a bucket is paired
    with the bucket's smallest id, never with all others.
3.  A joint likelihood over the registers of both texts and their known set
    sizes drops pairs that are clearly less similar than asked.
4.  The rest are compared on their full sets.
5.  Texts that share a bucket with the smallest id's group but are outside
    that group may still be linked to another member, or to each other.  Such
    families are cut into blocks and compared block by block inside the tasks,
    which return the links alone.

So a group of thousands of copies costs one pair per copy, and no link
between two groups is missed for that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import materialize, ship_by_value
from tidewater.llm.arrow_text import LOWER, blocks, mix, powers, text_buffer, word_hashes, word_spans
from tidewater.llm.components import connected
from tidewater.sources.tables import read_table

SHINGLE_WORDS = 5
#: Least similarity of linked texts, in percent of the union.
PERCENT = 80
#: 40 bands of 6 registers miss a pair of similarity 0.8 five times in a million.
BANDS, BAND_REGISTERS = 40, 6
REGISTERS = BANDS * BAND_REGISTERS
#: Ratio between two steps of a register, and the rate of the exponential values.
STEP, RATE = 1.1, 20.0
#: Pairs estimated this far below the least similarity are dropped: over five standard errors.
MARGIN = 0.15
#: Shingles in a block of texts that are compared with each other at once.
BLOCK_SHINGLES = 60_000
_FACTORS = powers(0xD1342543DE82EF95, REGISTERS + 1)[1:]


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles, with A-Z in lower case.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    windows = hashes.copy()
    for k in range(1, words):
        windows = mix(windows[:max(len(hashes) - k, 0)] * np.uint64(0x9FB21C651E98DF25) + hashes[k:])
    sets = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(windows[a:b - words + 1]))
        else:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole]) * np.uint64(0x9FB21C651E98DF25) + h)[0]
            sets.append(np.array([whole] if b > a else [], np.uint64))
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set: one byte per register; larger sets have larger registers."""
    if not len(shingles):
        return np.zeros(REGISTERS, np.uint8)
    least = np.full(REGISTERS, 2 ** 64 - 1, np.uint64)
    for k in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[k:k + 4096] * _FACTORS[:, None]).min(axis=1), out=least)
    value = -np.log1p(-np.minimum((least + 0.5) / 2.0 ** 64, 1 - 2.0 ** -53)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(STEP)), 0, 255).astype(np.uint8)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sketches (rows of ``a`` and ``b``) with known set sizes."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(share / (1 - share), (1 - share) / share)
    step = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (STEP - 1) / STEP) / np.log(STEP)
    up, down = step(share - (1 - share) * grid), step(1 - share - share * grid)
    even = np.maximum(1 - up - down, 1e-9)
    likelihood = above * np.log(up) + below * np.log(down) + (a.shape[1] - above - below) * np.log(even)
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def _sketch(words: int):
    def sketch(batches):
        for block in blocks(batches, "text"):
            sets = shingle_sets(block.column("text"), words)
            signed = lambda values: np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"),
                "n_shingles": np.array([len(s) for s in sets], np.int64),
                # Two independent sums over the elements identify a set.
                "set_a": signed([s.sum(dtype=np.uint64) for s in sets]),
                "set_b": signed([mix(s).sum(dtype=np.uint64) for s in sets]),
                "registers": pa.array([registers(s).tobytes() for s in sets], pa.binary())})
    return sketch


def _bands(batches):
    """One row per text and band; the key is the band's number and its register values."""
    weights = np.uint64(1) << np.arange(0, 8 * BAND_REGISTERS, 8, dtype=np.uint64)
    number = np.arange(BANDS, dtype=np.uint64) << np.uint64(8 * BAND_REGISTERS)
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint8)
        keys = (values.reshape(-1, BANDS, BAND_REGISTERS) * weights).sum(axis=2, dtype=np.uint64) + number
        ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(batch.num_rows), BANDS)))
        yield pa.RecordBatch.from_pydict({"band": keys.ravel().view(np.int64), "doc_id": ids})


def _likely(percent: int):
    def likely(batches):
        for batch in batches:
            size_a, size_b = batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy()
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b"))
            near = similarity(a, b, size_a, size_b) >= percent / 100 - MARGIN if batch.num_rows else []
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return likely


def _alike(percent: int, words: int):
    def alike(batches):
        for block in blocks(batches, "text_b"):
            heads = block.column("a").to_pylist()
            turn = [k for k, x in enumerate(heads) if not k or x != heads[k - 1]]    # a hot text repeats
            firsts = dict(zip(turn, shingle_sets(block.column("text_a").take(pa.array(turn, pa.int64())), words)))
            linked, first = [], None
            for k, second in enumerate(shingle_sets(block.column("text_b"), words)):
                first = firsts.get(k, first)
                shared = len(np.intersect1d(first, second, assume_unique=True))
                linked.append(shared > 0 and 100 * shared >= percent * (len(first) + len(second) - shared))
            yield block.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return alike


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, len(values), 4096):
        a, b = np.searchsorted(place, [low, low + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], place[a:b] - low] = 1
        shared += has @ has.T
    return shared


def _block_links(percent: int, words: int):
    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                texts = {x["doc_id"]: x for x in row["outside"] + row["family"]}
                ids, group = np.array(list(texts)), np.array([x["own"] for x in texts.values()])
                sets = shingle_sets(pa.array([x["text"] for x in texts.values()], pa.string()), words)
                sizes, shared = np.array([len(s) for s in sets]), _overlaps(sets)
                near = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
                a, b = np.nonzero(near & (group[:, None] != group) & (ids[:, None] < ids))
                yield pa.RecordBatch.from_pydict({"a": ids[a], "b": ids[b]})
    return compare


def _outside_links(buckets: DataFrame, groups: DataFrame, texts: DataFrame, bodies: DataFrame, percent: int,
                   words: int) -> DataFrame:
    """Links ``a, b`` between texts of one bucket that are in different groups."""
    group = lambda node, name: groups.select(F.col("node").alias(node), F.col("root").alias(name))
    grouped = (buckets.join(group("doc_id", "own"), "doc_id", "left").join(group("head", "main"), "head", "left")
               .select("band", "doc_id", F.coalesce("own", "doc_id").alias("own"),
                       F.coalesce("main", "head").alias("main")))
    mixed = grouped.where("own <> main").select("band").distinct()
    family = materialize(grouped.join(mixed, "band", "left_semi").select("main", "doc_id", "own").distinct()
                         .join(texts.select("doc_id", "n_shingles"), "doc_id"), "families")
    sizes = (family.groupBy("main").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
             .where("n > 2").select("main", F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks")))
    rows = (family.join(sizes, "main").join(bodies.dropDuplicates(["doc_id"]), "doc_id")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")))
    block = lambda df, name: df.groupBy("main", "block").agg(
        F.collect_list(F.struct("doc_id", "own", "text")).alias(name)).drop("block")
    return (block(rows.where("own <> main"), "outside").join(block(rows, "family"), "main").drop("main")
            .mapInArrow(_block_links(percent, words), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id in the row's group and ``kept`` marks
    that row.  Texts without words (null too) are linked with nothing.  Rows
    without an id have no group and are kept.  Rows that repeat an id are one
    document and share its group.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = materialize(docs.mapInArrow(
        _sketch(words), "doc_id long, n_shingles long, set_a long, set_b long, registers binary"), "sketches")
    sets = ["n_shingles", "set_a", "set_b"]
    known = sketches.where("doc_id is not null and n_shingles > 0")
    first = materialize(known.groupBy(*sets).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "texts")
    texts = materialize(sketches.join(first.select(*sets, F.col("first").alias("doc_id")), [*sets, "doc_id"])
                        .dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "registers"), "texts")

    bands = texts.select("doc_id", "registers").mapInArrow(_bands, "band long, doc_id long")
    heads = bands.groupBy("band").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    buckets = materialize(bands.join(heads.select("band", "head"), "band"), "buckets")

    # Only texts that share a bucket are ever compared: their bodies are set apart once.
    bodies = materialize(docs.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi"), "bodies")

    def links(pairs: DataFrame) -> DataFrame:
        sketch = lambda side: texts.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                                           F.col("registers").alias(f"registers_{side}"))
        body = lambda side: bodies.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
        possible = pairs.join(sketch("b"), "b").join(sketch("a"), "a").where(
            f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
        likely = materialize(possible.mapInArrow(_likely(percent), "a long, b long"), "pairs")
        return materialize(likely.join(body("b"), "b").join(body("a"), "a").select("a", "b", "text_a", "text_b")
                           .mapInArrow(_alike(percent, words), "a long, b long"), "links")

    found = links(buckets.where("doc_id <> head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct())
    groups = connected(found)
    more = materialize(_outside_links(buckets, groups, texts, bodies, percent, words), "links")
    if not more.isEmpty():
        groups = connected(found.union(more))

    members = (first.where("copies > 1").select(*sets, "first")
               .join(groups.withColumnRenamed("node", "first"), "first", "full")
               .select(*sets, "first", F.coalesce("root", "first").alias("root")))
    by_text = members.where("set_a is not null").select(*sets, "root")
    by_id = members.where("set_a is null").select(F.col("first").alias("doc_id"), F.col("root").alias("own_root"))
    component = F.coalesce("root", "own_root", "doc_id")
    return (sketches.select("doc_id", *sets).join(by_text, sets, "left").join(by_id, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose group is represented by a smaller id."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: two-word shingles, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]), words=2)


ship_by_value(__name__)
