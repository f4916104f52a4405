"""Streaming readers over files the tests write (all lines made up for the tests)."""

from __future__ import annotations

import json
import os

from tidewater.sources import streams as SS
from tidewater.sources.segments import segment_line_stream
from tidewater.streaming import jobs as J

LINE = '10.0.0.{i} - - [02/Mar/2026:00:00:0{s} +0000] "GET /p{i} HTTP/1.1" 200 {i} "-" "agent"'


def _segment(path, rows):
    with open(path, "w", encoding="utf-8") as fh:
        for seq, us, value in rows:
            fh.write(json.dumps({"seq": seq, "ts_us": us, "value": value}) + "\n")


def test_segment_source_reads_each_seq_once_across_a_restart(spark, tmp_path):
    folder, root, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(folder)
    base = 1_772_409_600_000_000
    _segment(f"{folder}/000001~edge00.log", [(1, base, LINE.format(i=1, s=1)), (2, base + 10, LINE.format(i=2, s=2)),
                                            (2, base + 10, LINE.format(i=2, s=2))])
    _segment(f"{folder}/000001~edge01.log", [(3, base + 5, "not a log line")])

    def run():
        J.run_stream(segment_line_stream(spark, folder).writeStream.option("checkpointLocation", ckpt)
                        .foreachBatch(J.append_sink(root)))
    run()
    _segment(f"{folder}/000002~edge00.log", [(4, base + 2_000_000, LINE.format(i=4, s=3))])
    run()
    _segment(f"{folder}/000000~edge09.log", [(5, base, LINE.format(i=5, s=1))])    # late, under an earlier name
    run()
    got = sorted((r["seq"], r["value"]) for r in J.read_appended(spark, root).collect())
    assert [s for s, _ in got] == [1, 2, 3, 4, 5]
    assert got[2][1] == "not a log line"


def test_text_folder_stream_keeps_file_names(spark, tmp_path):
    folder, root, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(f"{folder}/edge00")
    with open(f"{folder}/edge00/access-0000-000.log", "w", encoding="utf-8") as fh:
        fh.write("a line\nsecond\r\n")

    def run():
        J.run_stream(SS.text_dir_stream(spark, folder).writeStream.option("checkpointLocation", ckpt)
                        .foreachBatch(J.append_sink(root)))
    run()
    os.makedirs(f"{folder}/edge01")
    with open(f"{folder}/edge01/access-0000-000.log", "w", encoding="utf-8") as fh:
        fh.write("third\n")
    run()
    got = sorted(tuple(r) for r in J.read_appended(spark, root).collect())
    assert got == [("edge00/access-0000-000.log", "a line"), ("edge00/access-0000-000.log", "second\r"),
                   ("edge01/access-0000-000.log", "third")]
