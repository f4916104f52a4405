"""A user-defined, restartable streaming source of log lines in segment files.

Segment files hold one JSON object per line with ``seq``, ``ts_us`` (arrival
time in epoch microseconds) and ``value``.  The source is a Python data
source: Spark's driver only lists files, and the executors read them.  A large
file is cut into byte ranges that end at a line, and small files share a task.

An offset names the files written in the last days before the newest one, so
it does not grow with the age of the log.  A file that lands late, under
whatever name, is new if it is not in the offset; one that takes longer than
``maxFileAge`` to land is not read, as with Spark's own file source.  The first
run reads everything there is.
"""

from __future__ import annotations

import datetime as dt
import io
import json

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tidewater.config import ship_by_value
from tidewater.streaming.seen_ids import first_copies

ship_by_value(__name__)

SCHEMA = "seq bigint, arrival_ts timestamp, value string"
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _filesystem(path: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _list(path: str) -> dict[str, tuple[int, int]]:
    """Time of writing in microseconds and size of every segment file, by its name below ``path``."""
    from pyarrow import fs as pafs
    filesystem, base = _filesystem(path)
    infos = filesystem.get_file_info(pafs.FileSelector(base, recursive=True))
    found = {i.path[len(base.rstrip("/")) + 1:]: (i.mtime_ns // 1000, i.size) for i in infos if i.type == pafs.FileType.File}
    return {name: info for name, info in found.items() if not name.split("/")[-1].startswith((".", "_"))}


class SegmentPieces(InputPartition):
    """Byte ranges ``name, start, end`` for one task; a line belongs to the range in which it starts."""

    def __init__(self, pieces: list[tuple[str, int, int]]):
        self.pieces = pieces


def cut_into_tasks(sizes: list[tuple[str, int]], split_bytes: int) -> list[SegmentPieces]:
    """Pieces of at most ``split_bytes``, put together until a task has about as much."""
    tasks: list[SegmentPieces] = []
    room = 0
    for name, size in sizes:
        for start in range(0, size, split_bytes):
            end = min(size, start + split_bytes)
            if room < end - start:
                tasks.append(SegmentPieces([]))
                room = split_bytes
            tasks[-1].pieces.append((name, start, end))
            room -= end - start
    return tasks


class SegmentStreamReader(DataSourceStreamReader):
    def __init__(self, path: str, max_age_us: int, split_bytes: int):
        self.path, self.max_age_us, self.split_bytes = path.rstrip("/"), max_age_us, split_bytes

    def initialOffset(self) -> dict:
        return {"newest": None, "files": []}

    def latestOffset(self) -> dict:
        files = _list(self.path)
        if not files:
            return self.initialOffset()
        newest = max(written for written, _ in files.values())
        return {"newest": newest, "files": sorted(n for n, (written, _) in files.items() if written >= newest - self.max_age_us)}

    def partitions(self, start: dict, end: dict):
        known, listed = set(start["files"]), set(end["files"])
        oldest = None if start.get("newest") is None else start["newest"] - self.max_age_us

        def is_new(name: str, written: int) -> bool:
            if name in known:
                return False
            if oldest is None:      # the first run also takes what is too old to be listed
                return name in listed or written < end["newest"] - self.max_age_us
            return name in listed and written >= oldest
        return cut_into_tasks([(n, size) for n, (written, size) in sorted(_list(self.path).items()) if is_new(n, written)],
                              self.split_bytes)

    def read(self, partition: SegmentPieces):
        filesystem, base = _filesystem(self.path)
        for name, start, end in partition.pieces:
            with io.BufferedReader(filesystem.open_input_file(f"{base}/{name}"), 1 << 20) as lines:
                if start:
                    lines.seek(start - 1)
                    lines.readline()      # the rest of a line of the range before
                while lines.tell() < end and (line := lines.readline()):
                    if line.strip():
                        rec = json.loads(line)
                        yield rec["seq"], _EPOCH + dt.timedelta(microseconds=rec["ts_us"]), rec["value"]

    def commit(self, end: dict) -> None:
        """Nothing to release: progress is the offset kept in the checkpoint."""


class SegmentLineSource(DataSource):
    """``spark.readStream.format("segment_lines").option("path", folder).load()``.

    Options: ``maxFileAge`` in seconds (a week) and ``splitBytes`` (16 MB).
    """

    @classmethod
    def name(cls) -> str:
        return "segment_lines"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return SegmentStreamReader(self.options["path"], int(float(self.options.get("maxFileAge", 7 * 86400)) * 1_000_000),
                                   int(self.options.get("splitBytes", 16 << 20)))


def segment_line_stream(spark, folder: str, **options) -> DataFrame:
    """Register the source and open a stream of ``seq, arrival_ts, value`` over ``folder``, each seq once."""
    spark.dataSource.register(SegmentLineSource)
    return first_copies(spark.readStream.format("segment_lines").options(**options).load(folder))
