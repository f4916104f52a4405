"""Sinks: quarantine split, keyed upsert and per-batch text archives.

Writers follow one rule: a result is first written to a fresh, uniquely
named folder and then published by renaming it to its final name, which is
atomic on HDFS-like file systems.  If the final name already exists (a
replayed micro-batch, a rerun task) the earlier, identical result is kept
and only the fresh folder is removed.  Archives of posts are the exception:
there a batch that is written again replaces its file.
"""

from __future__ import annotations

import os
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from tidewater.functions import logs as L
from tidewater.operators.logs import LOG_TABLE_COLUMNS
from tidewater.config import ship_by_value
from tidewater.operators.windows import distinct_by

# Archive folders are named by this prefix and the batch's epoch milliseconds.
ARCHIVE_PREFIX = "Tweets_"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches the pattern."""
    fs, hpath = _fs(spark, pattern)
    return bool(fs.globStatus(hpath))


def publish(spark: SparkSession, fresh: str, final: str) -> bool:
    """Rename the folder ``fresh`` (made by the caller in this run) to ``final``.

    Returns False, and removes ``fresh``, when ``final`` already exists.
    """
    fs, src = _fs(spark, fresh)
    _, dest = _fs(spark, final)
    if fs.exists(dest):
        fs.delete(src, True)
        return False
    parent = dest.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dest):
        raise OSError(f"could not publish {fresh} as {final}")
    return True


def fresh_path(base: str, tag: str) -> str:
    return f"{base.rstrip('/')}/_{tag}-{uuid.uuid4().hex[:12]}"


def write_quarantine(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Add valid rows to ``out_dir/structured`` and bad lines to ``out_dir/quarantine``.

    Every load is a folder of its own below these; the returned patterns read
    all loads.  A seq that an earlier load has is left as it is.

    Lines are parsed and de-duplicated once into a staging table partitioned
    by validity; the two outputs are selected from it, so no line is parsed
    twice and every seq lands in exactly one output.
    """
    spark = lines.sparkSession
    parsed = distinct_by(L.parse_access_log(lines, ["seq", "arrival_ts", "segment", "value"]), "seq")
    good_path, bad_path = f"{out_dir}/structured/load-*", f"{out_dir}/quarantine/load-*"
    for earlier in (good_path, bad_path):
        if has_match(spark, earlier):
            parsed = parsed.join(spark.read.parquet(earlier).select("seq"), "seq", "left_anti")
    staged_path, load = fresh_path(out_dir, "staged"), uuid.uuid4().hex
    parsed.write.mode("errorifexists").partitionBy("is_valid").parquet(staged_path)
    staged = spark.read.parquet(staged_path).withColumn("is_valid", F.col("is_valid").cast("boolean"))
    for cond, cols, final in ((F.col("is_valid"), LOG_TABLE_COLUMNS, good_path),
                              (~F.col("is_valid"), ["seq", "arrival_ts", "segment", "value"], bad_path)):
        tmp = fresh_path(out_dir, "out")
        staged.where(cond).select(*cols).write.mode("errorifexists").parquet(tmp)
        publish(spark, tmp, final.replace("*", load))
    return good_path, bad_path


def upsert_new_keys(batch: DataFrame, target_path: str, key: str = "seq") -> int:
    """Insert the rows of ``batch`` whose key is not yet in the target table.

    Existing keys are left as they are, repeats inside the batch are one,
    and rerunning the same batch inserts nothing.  The target is a folder of
    Parquet parts; each merge adds one part folder after a left-anti join on
    the key.  Returns the number of rows inserted.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates([key])
    # A first merge that broke off leaves the folder without parts.
    has_parts = has_match(spark, f"{target_path}/part=*")
    if has_parts:
        current = spark.read.parquet(f"{target_path}/part=*").select(key)
        fresh = fresh.join(current, key, "left_anti")
    tmp = fresh_path(target_path, "merge")
    fresh.write.mode("errorifexists").parquet(tmp)
    n = spark.read.parquet(tmp).count()
    if n:
        publish(spark, tmp, f"{target_path}/part={uuid.uuid4().hex}")
    else:
        if not has_parts:
            publish(spark, tmp, f"{target_path}/part={uuid.uuid4().hex}")
        else:
            fs, p = _fs(spark, tmp)
            fs.delete(p, True)
    return n


def read_upserted(spark: SparkSession, target_path: str) -> DataFrame:
    """The merged table written by :func:`upsert_new_keys`."""
    return spark.read.parquet(f"{target_path}/part=*")


class TextArchive(DataSource):
    """Sink ``text_archive``: the texts of every batch as a file in a folder named by the batch.

    Takes ``batch_ms, text`` rows that are sorted by ``batch_ms`` within partitions.  Tasks write to a staging folder,
    one file at a time and as the rows come; the files are moved into place when all tasks are done, so a failed or
    repeated task leaves nothing in the archive.
    """

    @classmethod
    def name(cls) -> str:
        return "text_archive"

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return TextArchiveWriter(self.options["path"], self.options["merged"] == "true")


@dataclass
class ArchivedFiles(WriterCommitMessage):
    """Staged files of a task and where they belong."""

    moves: list[tuple[str, str]]


class TextArchiveWriter(DataSourceArrowWriter):
    def __init__(self, path: str, merged: bool):
        self.path, self.merged = path, merged
        self.staging = f"_staged-{uuid.uuid4().hex}"

    def _files(self):
        from pyarrow.fs import FileSystem
        return FileSystem.from_uri(re.sub("^file:/+", "file:///", self.path) if ":" in self.path else os.path.abspath(self.path))

    def write(self, iterator) -> ArchivedFiles:
        from pyspark import TaskContext

        system, root = self._files()
        context, now, out, moves = TaskContext.get(), None, None, []
        attempt = f"{root}/{self.staging}/{context.taskAttemptId()}"
        part = "part-00000.txt" if self.merged else f"part-{context.partitionId():05d}.txt"
        for batch in iterator:
            for ms, text in zip(batch.column("batch_ms").to_pylist(), batch.column("text").to_pylist()):
                if ms != now:
                    if out:
                        out.close()
                    elif not moves:
                        system.create_dir(attempt, recursive=True)
                    now, staged = ms, f"{attempt}/{ms}"
                    out = system.open_output_stream(staged)
                    moves.append((staged, f"{root}/{ARCHIVE_PREFIX}{ms}/{part}"))
                out.write(f"{text}\n".encode())
        if out:
            out.close()
        return ArchivedFiles(moves)

    def commit(self, messages) -> None:
        system, root = self._files()

        def move(staged_and_final):
            staged, final = staged_and_final
            system.create_dir(final.rpartition("/")[0], recursive=True)
            system.move(staged, final)      # replaces the file of an earlier run
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(move, (pair for message in messages if message for pair in message.moves)))
        self._clear(system, root)

    def abort(self, messages) -> None:
        self._clear(*self._files())

    def _clear(self, system, root: str) -> None:
        """Remove the staging folder, which belongs to this write alone."""
        if system.get_file_info(f"{root}/{self.staging}").type.name == "Directory":
            system.delete_dir(f"{root}/{self.staging}")


def archive_batches(posts: DataFrame, root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Write the texts of every non-empty batch into ``root/Tweets_<batch_ms>``.

    ``posts`` holds ``batch_time`` and ``text``.  Texts are written as they
    are, one per line, so a text with newlines spans several lines.

    With ``files_per_batch=1`` a batch is one file, and archiving the batch
    again replaces it; with None every input partition writes its share of a
    batch as a file of its own.  Returns ``batch_ms, n`` per folder.
    """
    merged = files_per_batch == 1
    keyed = posts.select(F.unix_millis("batch_time").alias("batch_ms"), "text")
    posts.sparkSession.dataSource.register(TextArchive)
    # Hash partitioning by batch keeps each batch whole inside one task.
    ((keyed.repartition("batch_ms") if merged else keyed).sortWithinPartitions("batch_ms")
     .write.format("text_archive").option("merged", str(merged).lower()).mode("append").save(root))
    return keyed.groupBy("batch_ms").agg(F.count(F.lit(1)).alias("n"))


ship_by_value(__name__)
