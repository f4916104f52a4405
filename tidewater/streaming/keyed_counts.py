"""Sliding counts from running state: a ring of second counts for every key.

Rows arrive in order of time, as from the live log; only those of one
micro-batch may be mixed.  (For files that land late, see
``tidewater.streaming.jobs``.)  A key's state is how many rows it had in each
second that a coming window can still reach, and no row is read twice.  When
the log has moved on, a timer hands out the ring, and the ticks passed since
the last time are computed from the rings alone.  A key that has been silent
for a whole window has no state.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidewater.config import ship_by_value
from tidewater.operators import windows as W
from tidewater.streaming.jobs import run_stream, status_class_rows, strict_url_rows
from tidewater.streaming.ledger import Ledger

#: A frequent key is counted in so many parts.
PARTS = 4
RING = "key string, second long, n long, told long, upto long"


class SecondCounts(StatefulProcessor):
    """Hands out ``key, second, n`` of the ring, with the last tick told before and the one to tell now."""

    def __init__(self, size: int):
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.ring = handle.getValueState("ring", "seconds array<long>, counts array<long>, told long")

    def _read(self) -> tuple[Counter, int | None]:
        seconds, counts, told = self.ring.get() or ((), (), None)
        return Counter(dict(zip(seconds, counts))), told

    def _keep(self, ring: Counter, told: int | None) -> None:
        self.ring.update((list(ring), list(ring.values()), told))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        ring, told = self._read()
        fresh = Counter(row.second for row in rows)
        if not ring:
            self.handle.registerTimer(min(fresh) * 1000)
        ring.update(fresh)
        self._keep(ring, told)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        ring, told = self._read()
        upto = timerValues.getCurrentWatermarkInMs() // 1000
        for second, n in ring.items():
            if second <= upto:
                yield Row(key=key[0], second=second, n=n, told=told, upto=upto)
        left = Counter({second: n for second, n in ring.items() if second > upto + 1 - self.size})
        if left:
            self._keep(left, upto)
            self.handle.registerTimer(upto * 1000 + 1)      # as soon as the log has moved on
        else:
            self.ring.clear()

    def close(self) -> None:
        pass


def live_counts_stream(rows: DataFrame, key: str, compute: Callable[[DataFrame, int], DataFrame], root: str, checkpoint: str,
                       size: int = W.WINDOW_SECONDS, trigger: str | None = None) -> StreamingQuery:
    """Stream: results of every tick over the last ``size`` seconds of ``seq, batch_time, key`` rows.

    ``compute(per_second, last_tick)`` gets the counts ``key, batch_time, n`` that the new ticks need.  Each tick is
    written once to table ``ticks`` below ``root``.  Copies of a seq count once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            told, first, upto = batch.agg(F.max("told"), F.min("second"), F.max("upto")).first()
            if upto is not None:
                counts = batch.groupBy(F.col("key").alias(key), F.timestamp_seconds("second").alias("batch_time")).agg(F.sum("n").alias("n"))
                ticks = compute(counts, upto).where(F.unix_seconds("window_end") >= (first if told is None else told + 1))
                Ledger(batch.sparkSession, root).land(ticks, batch_id, "ticks")
        finally:
            batch.unpersist()

    rings = (rows.select("seq", "batch_time", F.col(key).alias("key"), F.unix_seconds("batch_time").alias("second"),
                         F.pmod("seq", F.lit(PARTS)).alias("part"))
             .withWatermark("batch_time", "0 seconds").dropDuplicatesWithinWatermark(["seq"])
             .groupBy("key", "part")
             .transformWithState(SecondCounts(size), RING, "Append", "EventTime"))
    return run_stream(rings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle), trigger, keeps_state=True)


def live_top_urls_stream(lines: DataFrame, root: str, checkpoint: str, k: int = 10, trigger: str | None = None) -> StreamingQuery:
    """Stream: the ``k`` most requested urls of the last five minutes at every second, ``window_end, rank, url, n``."""
    top = lambda counts, last: W.sliding_top_k(counts, "url", k, last_tick=last)
    return live_counts_stream(strict_url_rows(lines), "url", top, root, checkpoint, trigger=trigger)


def live_class_counts_stream(lines: DataFrame, root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Stream: lines per status class over the last five minutes at every second, ``window_end, status_class, n``."""
    counts = lambda per_second, last: W.sliding_counts(per_second, ["status_class"], last_tick=last)
    return live_counts_stream(status_class_rows(lines), "status_class", counts, root, checkpoint, trigger=trigger)


ship_by_value(__name__)
