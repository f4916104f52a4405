"""Session settings and the shared working folder.

Jobs that write intermediate tables, streaming checkpoints or archives put
them under the folder the cluster names in ``spark.checkpoint.dir`` (a
shared file system on a real cluster).  The library never invents a
machine-local folder: a caller that has no such setting must set one, as
the tests do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Defaults tuned for a local test run; a cluster sets its own values.
LOCAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidewater", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(LOCAL_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All times in the tables are UTC; text times are read as UTC wall clock."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(SparkContext.setCheckpointDir) before running jobs that write state")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidewater/{name}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module_name: str) -> None:
    """Send the functions of a module to Python workers by value.

    Code that runs inside Python tasks (pandas functions, data sources,
    state functions) then works even where the package is not installed on
    the executors.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def materialize(df, name: str):
    """Write ``df`` once to a fresh table in the shared folder and read it back.

    Used where one intermediate table feeds several branches of a plan, so
    that the input is scanned and parsed once and a lost executor recomputes
    from the written table, not from the raw input.  Without a checkpoint
    folder the DataFrame is returned as it is (each branch recomputes it).
    """
    spark = df.sparkSession
    try:
        path = work_dir(spark, name)
    except RuntimeError:
        return df
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
