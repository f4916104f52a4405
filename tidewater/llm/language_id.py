"""Language identification with error-correcting output codes.

Each language gets a binary codeword.  One n-gram classifier per bit tells
the languages with a 1 from those with a 0, and a text belongs to the
language whose codeword costs least when every bit's margin is charged with
a logistic loss.  A code with spare bits outvotes single wrong classifiers;
a small lead over the next codeword marks the text as ambiguous.

The classifiers are naive Bayes over hashed letter trigrams, so they need
only trigram counts per language.  Spark sums those over all labelled rows;
the driver sees one vector per language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import ship_by_value
from tidewater.llm.arrow_text import blocks, text_buffer
from tidewater.sources.tables import read_table

#: Trigrams are hashed to this many counters.
BUCKETS = 4096
#: A text whose best codeword leads the next by less than this share is ambiguous.
LEAST_LEAD = 0.05
UNDETERMINED = "und"
#: Bytes that can be part of a letter: a-z and everything beyond ASCII.
_LETTER = np.array([97 <= b <= 122 or b > 127 for b in range(256)])
_AS_LETTER = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """A row of hashed trigram counts per text, over case-folded letters; other characters read as a space."""
    data, offsets = text_buffer(pc.utf8_lower(texts))
    codes = _AS_LETTER[data]
    out = np.zeros((len(texts), BUCKETS), np.int64)
    if len(codes) > 2:
        codes = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)
                 ^ codes[2:] * np.uint32(0xC2B2AE3D))
        codes = (codes * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        for k, (a, b) in enumerate(zip(offsets, offsets[1:])):
            if b - a > 2:
                out[k] = np.bincount(codes[a:b - 2], minlength=BUCKETS)
    return out


def codewords(n: int) -> np.ndarray:
    """n rows of -1 and 1.  Up to six languages get every possible split of them as a bit;
    more get Hadamard rows, of which any two differ in half of the bits."""
    if n <= 6:
        bits = [[1 if split >> k & 1 else -1 for split in range(1, 2 ** (n - 1))] for k in range(n)]
        return np.array(bits).reshape(n, -1)
    width = 1 << (n - 1).bit_length()
    return np.array([[1 - 2 * ((row & bit).bit_count() & 1) for bit in range(1, width)] for row in range(n)])


@dataclass
class LanguageCoder:
    """Codewords of the known languages and the n-gram weights of every bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageCoder:
        """counts: trigram counts, a row per language."""
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True) if len(languages) else counts
        code = codewords(len(languages)) if len(languages) else np.zeros((0, 0))
        columns = []
        for bit in code.T:
            columns.append(np.log(share[bit > 0].mean(axis=0)) - np.log(share[bit < 0].mean(axis=0)))
        weights = np.array(columns).reshape(-1, BUCKETS).T
        # A bit counts by how far apart its classifier puts the two sides on average.
        trust = np.abs(share @ weights).mean(axis=0) if len(languages) else np.zeros(0)
        return cls(languages, code, weights, trust / trust.sum() if trust.size else trust)

    def decode(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, lead over the next codeword (0 to 1) and an ambiguity flag per text."""
        counts = trigram_counts(texts)
        total = counts.sum(axis=1)
        data, offsets = text_buffer(texts)
        ascii_letters = np.concatenate([[0], np.cumsum(np.isin(data | 32, np.arange(97, 123)) & (data < 128))])
        letters = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
        for k in np.flatnonzero(~letters & (offsets[1:] > offsets[:-1])):
            letters[k] = any(c.isalpha() for c in texts[int(k)].as_py() or "")
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        if len(self.languages) == 1:
            return ([self.languages[0] if x else UNDETERMINED for x in letters],
                    letters.astype(float), ~letters)
        margins = (counts @ self.weights) / np.sqrt(np.maximum(total, 1))[:, None]
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        first, second = np.partition(losses, 1, axis=1)[:, :2].T
        lead = np.where(letters, (second - first) / np.maximum(second + first, 1e-12), 0.0)
        best = losses.argmin(axis=1)
        names = [self.languages[b] if x else UNDETERMINED for b, x in zip(best, letters)]
        return names, np.clip(lead, 0, 1), lead < LEAST_LEAD


def is_held_out(doc_id: str = "doc_id"):
    """The quarter of the documents that never teaches the classifiers."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageCoder:
    """Learn from every row with a language; rows without text teach nothing."""

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for block in blocks(batches, "text"):
            counts, names = trigram_counts(block.column("text")), block.column("lang").to_pylist()
            for name in set(names):
                rows = np.array([n == name for n in names])
                sums[name] = sums.get(name, 0) + counts[rows].sum(axis=0)
        if sums:
            yield pa.RecordBatch.from_pydict({
                "lang": [x for name in sums for x in [name] * BUCKETS],
                "bucket": list(range(BUCKETS)) * len(sums),
                "n": np.concatenate(list(sums.values()))})

    rows = (labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
            .select(F.col(text).alias("text"), F.col(language).alias("lang"))
            .mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, rows["lang"]) if len(rows) else [], rows["bucket"]] = rows["n"]
    return LanguageCoder.from_counts(languages, counts)


def identify(docs: DataFrame, coder: LanguageCoder, keys: list, text: str = "text") -> DataFrame:
    """``keys`` of every row with ``lang_pred, score, ambiguous``.

    A null text, or one without a letter, is ``und`` with score 0 and ambiguous.
    Repeated rows each get their own, equal, answer.
    """

    def predict(batches):
        for block in blocks(batches, "__text"):
            names, lead, ambiguous = coder.decode(block.column("__text"))
            columns = {n: block.column(n) for n in block.schema.names if n != "__text"}
            yield pa.RecordBatch.from_pydict(columns | {
                "lang_pred": pa.array(names, pa.string()), "score": lead, "ambiguous": ambiguous})

    rows = docs.select(*keys, F.col(text).alias("__text"))
    out = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "__text")
    return rows.mapInArrow(predict, out + "lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is clear, with all their columns."""
    coder = fit(docs.where(~is_held_out()), text)

    def clear(batches):
        for block in blocks(batches, text):
            yield block.filter(pa.array(~coder.decode(block.column(text))[2]))

    return docs.mapInArrow(clear, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones.

    Returns ``doc_id, held_out, lang_pred, score, ambiguous``; see ``identify``.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    coder = fit(docs.where(~is_held_out()))
    return identify(docs, coder, ["doc_id", is_held_out().alias("held_out")])


ship_by_value(__name__)
