"""Token ids in flat binary files that training jobs map into memory.

A corpus is a folder with a pair of files for every partition of documents:

* ``<part>.tokens``: the ids of all its documents, one after the other, as
  unsigned little-endian integers, 16 bits wide if the vocabulary allows it
  and 32 otherwise;
* ``<part>.documents``: per document its id and the place of its first token
  in the part, as signed little-endian 64-bit integers.

Documents are in ascending order of their id, within a part and from part to
part.  The table ``parts`` in the same folder lists the parts in order, with
the corpus place of their first token (``base``, the sum of all parts before).
Tasks write under names of their own and only what ``parts`` lists belongs to
the corpus, so a repeated or broken-off task adds nothing that a reader sees.
"""

from __future__ import annotations

import os
import re
import unicodedata
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import ship_by_value, work_dir
from tidewater.llm.arrow_text import blocks
from tidewater.sources.tables import read_table

#: Follows the last token of every document.
END_OF_DOCUMENT = 1
#: Stands for a missing document id.
NO_ID = -2 ** 63
#: A task forgets the ids of its words when it knows more than this.
KNOWN_WORDS = 300_000
#: Tokens that a reader holds at once, unless a document is longer.
READ_TOKENS = 1_000_000


class WordEncoder:
    """Token ids of texts by a word-level vocabulary: one that folds case and never joins letters to what surrounds them.

    Texts repeat most of their words, so they are cut at white space and each distinct word goes through the tokenizer
    once.  Of those, plain lower-case words skip its normalization, which would change nothing.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"    # a task has one core
        self.coder = Tokenizer.from_str(vocabulary)
        self.plain = Tokenizer(self.coder.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.kind = np.dtype("<u2" if self.coder.get_vocab_size() <= 2 ** 16 else "<u4")
        self.ends_word = np.zeros(self.coder.get_vocab_size(), bool)
        suffix = self.coder.model.end_of_word_suffix
        self.ends_word[[k for token, k in self.coder.get_vocab().items() if token.endswith(suffix)]] = True
        self.known = {"": b""}

    def learn(self, words: set[str]) -> None:
        """Remember the ids of words without white space."""
        parts = {}
        for word in words:
            letters = word.rstrip(".,")
            small = letters.lower()
            # The lower case of a capital sigma depends on what follows it.
            if small.isalpha() and "\u03a3" not in letters and unicodedata.is_normalized("NFC", letters):
                parts[word] = small, word[len(letters):]
        plain = list({letters for letters, _ in parts.values()}.difference(self.known))
        groups = [plain[k:k + 1000] for k in range(0, len(plain), 1000)]
        for some, found in zip(groups, self.plain.encode_batch_fast([" ".join(x) for x in groups], add_special_tokens=False)):
            ids = np.array(found.ids, self.kind)
            cuts = ((np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize).tolist()
            spelled = ids.tobytes()
            self.known.update((word, spelled[a:b]) for word, a, b in zip(some, [0, *cuts], cuts))
        other = [*{tail for _, tail in parts.values()}.union(words.difference(parts)).difference(self.known)]
        self.known.update(zip(other, (np.array(x.ids, self.kind).tobytes() for x in self.coder.encode_batch_fast(other, add_special_tokens=False))))
        self.known.update((word, self.known[letters] + self.known[tail]) for word, (letters, tail) in parts.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as they stand in the files."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        distinct = set().union(*words)
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": b""}
        self.learn(distinct.difference(self.known))
        return [b"".join(map(self.known.__getitem__, of)) for of in words]


def _files(path: str):
    """The file system of a folder, with mapped reads where it is local, and the folder's path there."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    system, folder = FileSystem.from_uri(re.sub("^file:/+", "file:///", path) if ":" in path else os.path.abspath(path))
    return LocalFileSystem(use_mmap=True) if system.type_name == "local" else system, folder


def write_tokens(docs: DataFrame, vocabulary_file: str, path: str, text: str = "text", key: str = "doc_id") -> None:
    """Encode every text, end it with ``END_OF_DOCUMENT`` and write the corpus to the new folder ``path``.

    A null text is empty.  Rows that repeat an id stand next to each other, and rows without an id come first.
    All executors must reach ``path``, by a scheme that Arrow knows.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    _files(path)[0].create_dir(_files(path)[1], recursive=True)

    def write(batches):
        coder, name, place, documents, tokens = WordEncoder(vocabulary), uuid.uuid4().hex, None, 0, 0
        end = np.array([END_OF_DOCUMENT], coder.kind).tobytes()
        system, folder = _files(path)
        with (system.open_output_stream(f"{folder}/{name}.tokens") as ids_file,
              system.open_output_stream(f"{folder}/{name}.documents") as documents_file):
            for block in blocks(batches, "text"):
                place = block.column("place")[0].as_py() if place is None else place
                ids = coder.encode([x or "" for x in block.column("text").to_pylist()])
                sizes = np.array([len(x) // coder.kind.itemsize + 1 for x in ids], np.int64)
                keys = block.column("key").fill_null(NO_ID).to_numpy()
                ids_file.write(end.join([*ids, b""]))
                documents_file.write(np.column_stack([keys, tokens + np.cumsum(sizes) - sizes]).astype("<i8").tobytes())
                documents, tokens = documents + len(sizes), tokens + int(sizes.sum())
        yield pa.RecordBatch.from_pydict({"place": pa.array([place], pa.int64()), "part": [name], "documents": [documents], "tokens": [tokens],
                                          "width": pa.array([coder.kind.itemsize], pa.int32())})

    # The hash spreads the rows of a much repeated id over several parts.
    order = ["key", F.xxhash64("text")]
    parts = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
             .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.spark_partition_id().cast("long"))
             .mapInArrow(write, "place long, part string, documents long, tokens long, width int").where("documents > 0"))
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)    # a row per part
    parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document of a corpus.

    ``start`` is the number of tokens in all documents before and ``ids`` the document's tokens, its end included,
    as little-endian unsigned 32-bit numbers.
    """
    def read(batches):
        system, folder = _files(path)
        for part in (part for batch in batches for part in batch.to_pylist()):
            with system.open_input_file(f"{folder}/{part['part']}.documents") as file:
                keys, starts = np.frombuffer(file.read_buffer(), "<i8").reshape(-1, 2).T
            edges, at = np.append(starts, part["tokens"]), 0
            with system.open_input_file(f"{folder}/{part['part']}.tokens") as file:
                while at < len(keys):
                    to = max(at + 1, int(np.searchsorted(edges, edges[at] + READ_TOKENS, "right")) - 1)
                    first, last = int(edges[at]), int(edges[to])
                    width = part["width"]
                    ids = np.frombuffer(file.read_at((last - first) * width, first * width), f"<u{width}").astype("<u4")
                    cuts = ((edges[at:to + 1] - first) * 4).astype(np.int64)
                    column = pa.Array.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(keys[at:to], mask=keys[at:to] == NO_ID), "start": edges[at:to] + part["base"],
                        "n_tokens": np.diff(edges[at:to + 1]), "ids": column.cast(pa.binary())})
                    at = to

    parts = spark.read.parquet(f"{path}/parts")
    return (parts.repartition(max(parts.count(), 1))    # a task for each part
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of all documents to files in the shared folder and list what the files hold."""
    path = work_dir(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]), default_vocabulary(), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


ship_by_value(__name__)
