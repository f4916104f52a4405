"""An idempotent, versioned store for ``foreachBatch`` sinks.

A streaming job lands the rows of every micro-batch under
``<root>/<name>/batch=<id>`` and publishes recomputed results the same way.
Each folder is written under a fresh name and renamed into place, so a
replayed micro-batch finds its folder already there and changes nothing;
results are read back as the latest version per key.  This keeps outputs
exact when files arrive out of order and when a query restarts from its
checkpoint, without ever deleting earlier output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.sinks import fresh_path, path_exists, publish

SPANS = "lo bigint, hi bigint"


class Ledger:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def land(self, df: DataFrame, batch_id: int, name: str, partition_by: tuple[str, ...] = ()) -> bool:
        """Publish ``df`` as version ``batch_id`` of table ``name`` unless it exists."""
        final = f"{self.path(name)}/batch={batch_id:012d}"
        if path_exists(self.spark, final):
            return False
        tmp = fresh_path(self.root, f"{name}-{batch_id}")
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(tmp)
        return publish(self.spark, tmp, final)

    def land_rows(self, df: DataFrame, batch_id: int) -> bool:
        """Land input rows in folders by the hour of their ``batch_time``."""
        return self.land(df.withColumn("hour", F.floor(F.unix_seconds("batch_time") / 3600)), batch_id, "rows",
                         partition_by=("hour",))

    def rows_between(self, lo: int, hi: int | None = None) -> DataFrame:
        """Landed rows of the seconds lo..hi, read from the folders of their hours only."""
        second, rows = F.unix_seconds("batch_time"), self.read("rows")
        rows = rows.where((F.col("hour") >= lo // 3600) & (second >= lo))
        if hi is not None:
            rows = rows.where((F.col("hour") <= hi // 3600) & (second <= hi))
        return rows.drop("hour")

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """All versions of a table, with the integer column ``batch``."""
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema + ", batch bigint")
        return (self.spark.read.option("basePath", self.path(name))
                .parquet(f"{self.path(name)}/batch=*")
                .withColumn("batch", F.col("batch").cast("long")))

    def _base(self, name: str) -> int | None:
        """Batch id of the newest compacted copy of ``name``, if any."""
        base = f"{name}__base"
        if not self.exists(base):
            return None
        return self.read(base).agg(F.max("batch")).first()[0]

    def _current(self, name: str, schema: str | None) -> DataFrame:
        """The newest compacted copy plus the versions published after it."""
        base_id = self._base(name)
        df = self.read(name, schema)
        if base_id is None:
            return df
        base = self.read(f"{name}__base").where(F.col("batch") == base_id)
        return base.unionByName(df.where(F.col("batch") > base_id))

    def _newest(self, name: str, keys: list[str], df: DataFrame) -> DataFrame:
        """Newest version of each key, from its rows and from the keys known to be recomputed."""
        versions = df.select(*keys, "batch")
        if self.exists(f"{name}__keys"):
            done, base_id = self.read(f"{name}__keys").select(*keys, "batch"), self._base(name)
            versions = versions.unionByName(done if base_id is None else done.where(F.col("batch") > base_id))
        return versions.groupBy(*keys).agg(F.max("batch").alias("batch"))

    def latest(self, name: str, key: str | list[str], where: Column | None = None,
               schema: str | None = None, below: int | None = None) -> DataFrame:
        """Rows of the newest version holding each key (all rows of that version).

        A version whose keys are landed as ``<name>__keys`` also replaces the
        rows of keys for which it has none.  ``below`` leaves out the versions
        from that batch on.
        """
        keys = [key] if isinstance(key, str) else key
        df = self._current(name, schema)
        if where is not None:
            df = df.where(where)
        if below is not None:
            df = df.where(F.col("batch") < below)
        newest = self._newest(name, keys, df)
        return df.join(newest, [*keys, "batch"]).drop("batch")

    def land_ticks(self, df: DataFrame, batch_id: int, name: str, span: tuple[int, int], key: str) -> None:
        """Publish the results of all seconds of ``span``, first and last included, as version ``batch_id``."""
        if batch_id and self.exists(name) and not self.exists(f"{name}__spans"):
            self.compact(name, key, batch_id - 1)      # versions whose spans were never recorded
        self.land(df, batch_id, name)
        self.land(self.spark.createDataFrame([span], SPANS), batch_id, f"{name}__spans")

    def latest_ticks(self, name: str, key: str) -> DataFrame:
        """Like :meth:`latest` for a table of seconds; what :meth:`land_ticks` published is read without a join.

        A row counts unless a later version covers its second.  There is one
        span a version, and none older than the compacted copy is looked at.
        """
        if not self.exists(f"{name}__spans"):
            return self.latest(name, key)
        spans, base_id = self.read(f"{name}__spans"), self._base(name)
        if base_id is not None:
            spans = spans.where(F.col("batch") > base_id)
        second, replaced = F.unix_seconds(key), F.lit(False)
        for batch, lo, hi in sorted(spans.select("batch", "lo", "hi").collect()):
            replaced = replaced | ((F.col("batch") < batch) & second.between(lo, hi))
        return self._current(name, None).where(~replaced).drop("batch")

    def compact(self, name: str, key: str | list[str], batch_id: int) -> bool:
        """Publish the newest rows of every key as one compacted copy at ``batch_id``.

        Readers of :meth:`latest` then start from that copy and skip older
        versions; nothing is deleted.  Idempotent like :meth:`land`.
        """
        keys = [key] if isinstance(key, str) else key
        df = self._current(name, None)
        newest = self._newest(name, keys, df).withColumnRenamed("batch", "_newest")
        rows = (df.join(newest, keys).where(F.col("batch") == F.col("_newest"))
                .drop("_newest", "batch"))
        final = f"{self.path(name + '__base')}/batch={batch_id:012d}"
        if path_exists(self.spark, final):
            return False
        tmp = fresh_path(self.root, f"{name}-base-{batch_id}")
        rows.write.mode("errorifexists").parquet(tmp)
        return publish(self.spark, tmp, final)
