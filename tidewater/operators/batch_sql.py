"""Any SQL on every one-second batch, in one Spark query."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import materialize, work_dir

JOBS_AT_A_TIME = 8

# Name, and SQL over ``requests`` that returns ``item`` and ``value``.
REPORTS = {
    "busiest": "select url as item, count(*) as value from requests group by url order by value desc, item limit 3",
    "agents": "select 'distinct' as item, count(distinct agent) as value from requests",
    "refused": "select distinct url as item, status as value from requests where status between 400 and 499",
}


def run_per_batch(requests: DataFrame, query: str) -> DataFrame:
    """``batch_time`` and the columns of ``query``, run on each batch alone.

    The query sees the rows of one ``batch_time`` as ``requests``.  It is a
    lateral subquery of the table of batches, which Spark turns into joins,
    groups and windows by batch: limits, ``distinct``, window functions and
    aggregates all stay within their batch, without one job per second of
    data.  What Spark cannot turn round in this way, such as a subquery inside
    an expression, runs batch by batch: right for a stream, which brings a few
    seconds at a time, but slow for a long log, where a ``with`` clause and a
    join say the same.  The requests are written once, as the batches and the
    query both read them.
    """
    return _on_written(materialize(requests, "requests"), query)


def _on_written(requests: DataFrame, query: str) -> DataFrame:
    requests.createOrReplaceTempView("requests_of_all_batches")
    try:
        result = requests.sparkSession.sql(f"""
            select b.batch_time as _batch, r.*
            from (select distinct batch_time from requests_of_all_batches) b,
            lateral (with requests as (select a.* from requests_of_all_batches a where a.batch_time = b.batch_time)
                     select * from ({query.strip().rstrip(';')}
                     )) r""")
        # A batch that is still looked up from within is left in the plan as a reference outwards.
        joined = "outer(" not in result._jdf.queryExecution().optimizedPlan().toString()
    except AnalysisException:
        joined = False
    return _named(result) if joined else _one_by_one(requests, query)


def _named(result: DataFrame) -> DataFrame:
    """A query that returns ``batch_time`` itself needs no second one."""
    if "batch_time" in result.columns:
        return result.drop("_batch")
    return result.withColumnRenamed("_batch", "batch_time")


def _one_by_one(requests: DataFrame, query: str) -> DataFrame:
    """The query on every batch in a job of its own, several at a time; results are written and read back."""
    spark = requests.sparkSession
    folder = work_dir(spark, "batch-sql")
    # In order of time, so that a batch is read from a few row groups.
    requests.repartitionByRange("batch_time").sortWithinPartitions("batch_time").write.parquet(f"{folder}/requests")
    sessions = threading.local()

    def answer(second: int | None) -> DataFrame:
        if not hasattr(sessions, "own"):      # views belong to a session
            sessions.own = spark.newSession()
            sessions.own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
        batch = F.timestamp_seconds(F.lit(second).cast("long"))
        (sessions.own.read.schema(requests.schema).parquet(f"{folder}/requests").where(F.col("batch_time") == batch)
         .createOrReplaceTempView("requests"))
        found = sessions.own.sql(query)
        return _named(found.select(batch.alias("_batch"), *[F.col(f"`{c}`") for c in found.columns]))

    schema = answer(None).schema      # raises what is wrong with the query
    seconds = [row[0] for row in requests.select(F.unix_seconds("batch_time")).distinct().toLocalIterator()]
    if not seconds:
        return spark.createDataFrame([], schema)
    with ThreadPoolExecutor(JOBS_AT_A_TIME) as pool:
        list(pool.map(lambda second: answer(second).write.parquet(f"{folder}/results/{second}"), seconds))
    return spark.read.schema(schema).parquet(f"{folder}/results/*")


def run_reports(requests: DataFrame, reports: dict[str, str]) -> DataFrame:
    """``batch_time, report, item, value`` of several named queries on each batch."""
    requests = materialize(requests, "requests")
    return reduce(DataFrame.unionByName, [
        _on_written(requests, query).select("batch_time", F.lit(name).alias("report"),
                                            F.col("item").cast("string").alias("item"),
                                            F.col("value").cast("long").alias("value"))
        for name, query in reports.items()])
