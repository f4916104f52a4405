"""Ids seen are kept as ranges, and each id passes once across micro-batches and restarts."""

from __future__ import annotations

import json
import random

from tidewater.sources.segments import SegmentStreamReader, segment_line_stream
from tidewater.streaming import jobs as J


def _write(folder, name, seqs):
    folder.mkdir(exist_ok=True)
    lines = [json.dumps({"seq": n, "ts_us": n, "value": "ä" * (n % 50)}, ensure_ascii=False) for n in seqs]
    (folder / name).write_text("\n".join(lines) + "\n" * (len(seqs) % 2), encoding="utf-8")


def test_pieces_of_a_segment_hold_every_line_once(tmp_path):
    """Cut at every possible size, so that borders fall on line ends and inside characters."""
    _write(tmp_path, "a", range(40))
    _write(tmp_path, "b", range(40, 43))
    for size in [*range(1, 200), 1 << 20]:
        reader = SegmentStreamReader(str(tmp_path), 10**12, size)
        tasks = reader.partitions(reader.initialOffset(), reader.latestOffset())
        assert all(sum(end - start for _, start, end in t.pieces) <= size for t in tasks)
        assert [row[0] for t in tasks for row in reader.read(t)] == list(range(43))


def test_offsets_forget_old_files_but_read_them_once(tmp_path):
    import os
    reader, read = SegmentStreamReader(str(tmp_path), 100_000_000, 1 << 20), []
    offset = reader.initialOffset()
    # Name and time of writing in seconds; "late" lands after files that are newer and sort behind it.
    for landed in ([("m1", 10), ("m2", 500), ("m3", 590)], [("a-late", 550)], [("m4", 2000)], []):
        for name, written in landed:
            _write(tmp_path, name, [written])
            os.utime(tmp_path / name, (written, written))
        end = reader.latestOffset()
        read.append([row[0] for task in reader.partitions(offset, end) for row in reader.read(task)])
        offset = end
    assert read == [[10, 500, 590], [550], [2000], []]
    assert offset["files"] == ["m4"]


def test_a_segment_read_in_pieces_gives_each_seq_once(spark, tmp_path):
    _write(tmp_path / "in", "one", [*range(300), *range(0, 300, 7)])
    J.run_stream(segment_line_stream(spark, str(tmp_path / "in"), splitBytes=500).writeStream
                 .option("checkpointLocation", str(tmp_path / "checkpoint")).foreachBatch(J.append_sink(str(tmp_path / "out"))))
    got = J.read_appended(spark, str(tmp_path / "out"))
    assert sorted(r.seq for r in got.collect()) == list(range(300))
