"""Packing of tokenized documents into sequences that never cross a document.

A document of n tokens is cut into the powers of two that n is a sum of:
as many full sequences as fit, then one piece per binary digit of the rest.
Every piece is a sequence of its own and needs no padding, and sequences of
one length form a bucket from which batches of equal shape are drawn
(``pieces.write.partitionBy("length")`` lays the buckets out as folders).
No row has to meet another, so packing takes one pass and no shuffle.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import ship_by_value
from tidewater.llm.arrow_text import blocks
from tidewater.sources.tables import read_table

SEQUENCE_TOKENS = 1024
#: Follows the last token of every document.
END_OF_DOCUMENT = 0
#: Sequence ids hold the bucket (the power of two) above this many bits.
BUCKET_SHIFT = 59
#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LONG_BLANKS = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")


def byte_tokenizer(ranks: bytes):
    """A function from text to an array of ids, for a vocabulary file of base64 tokens and ranks.

    The end-of-text marker inside a text becomes its own id, as the vocabulary defines it.
    """
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    coder = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                              special_tokens={END_OF_TEXT: len(merges)})
    blank = tiktoken.Encoding("blank", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})

    def encode(text: str) -> np.ndarray:
        # A run of white space is one unit, but for the last character before a word.  The pattern finds that by going
        # back, which takes too much memory in long runs, so these are set apart here.
        parts, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [coder.encode_to_numpy(text[at:run.start()], allowed_special="all"), blank.encode_to_numpy(text[run.start():end])]
            at = end
        last = coder.encode_to_numpy(text[at:], allowed_special="all")
        return np.concatenate([*parts, last]) if parts else last
    return encode


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """The powers of two, none above ``longest``, that add up to ``tokens``, largest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, ranks_file: str, longest: int = SEQUENCE_TOKENS, text: str = "text",
         key: str = "doc_id") -> DataFrame:
    """One row per piece: ``key, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers.
    A null or empty text is one piece with just the end token.  Repeated rows
    are packed again, each into sequences of its own.  ``longest`` is a power
    of two.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    end = np.array([END_OF_DOCUMENT], "<u4")

    def cut(batches):
        encode = byte_tokenizer(ranks)
        for block in blocks(batches, "text"):
            ids = [part for text in block.column("text").to_pylist() for part in (encode(text or ""), end)]
            tokens = np.array([len(x) + 1 for x in ids[::2]], np.int64)
            lengths = [piece_lengths(n, longest) for n in tokens.tolist()]
            flat = np.array([n for pieces in lengths for n in pieces], np.int64)
            of = np.repeat(np.arange(len(tokens)), [len(x) for x in lengths])
            ends = np.cumsum(flat)
            before = np.cumsum(tokens) - tokens
            edges = np.concatenate([[0], ends]).astype(np.int64) * 4
            packed = pa.Array.from_buffers(pa.large_binary(), len(flat),
                                           [None, pa.py_buffer(edges.tobytes()), pa.py_buffer(np.concatenate(ids).astype("<u4"))])
            yield pa.RecordBatch.from_pydict({
                "key": block.column("key").take(pa.array(of)), "start": ends - flat - before[of],
                "length": flat, "ids": packed.cast(pa.binary()), "doc_tokens": tokens[of]})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    bucket = F.log2("length").cast("long")
    return (rows.mapInArrow(cut, f"key {kind}, start long, length long, ids binary, doc_tokens long")
            .select(F.col("key").alias(key), "start", "length", "ids", "doc_tokens",
                    (F.shiftleft(bucket, BUCKET_SHIFT) + F.monotonically_increasing_id()).alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset")))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 1024 tokens, with a checksum of each piece's ids."""
    return with_checksums(pack(read_table(spark, data_dir, "documents", ["doc_id", "text"]), default_tokenizer()))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32`` in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


ship_by_value(__name__)
