"""Any SQL on each batch alone, subqueries in expressions included."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidewater.operators.batch_sql import run_per_batch

#: Made-up requests: batch second, url, status.
ROWS = [(1, "/a", 200), (1, "/b", 404), (1, "/b", 404), (2, "/a", 500), (2, "/c", 200), (3, "/a", 200)]


def _requests(spark, rows=ROWS):
    return spark.createDataFrame(rows, "t long, url string, status int").select(
        F.timestamp_seconds("t").alias("batch_time"), "url", "status")


@pytest.mark.parametrize("query, want", [
    ("select url from requests where status > (select avg(status) from requests)", [(1, "/b"), (1, "/b"), (2, "/a")]),
    ("select url, (select max(status) from requests) as top from requests where url = '/a'", [(1, "/a", 404), (2, "/a", 500), (3, "/a", 200)]),
    ("select distinct url from requests where url not in (select url from requests where status >= 400)", [(1, "/a"), (2, "/c"), (3, "/a")]),
    ("select url from requests r where exists (select 1 from requests s where s.status > r.status)", [(1, "/a"), (2, "/c")]),
    ("select url, count(*) as n from requests group by url order by n desc, url limit 1;", [(1, "/b", 2), (2, "/a", 1), (3, "/a", 1)]),
])
def test_a_query_sees_one_batch(spark, query, want):
    got = run_per_batch(_requests(spark), query)
    names = [c for c in got.columns if c != "batch_time"]
    assert sorted(map(tuple, got.select(F.unix_seconds("batch_time"), *names).collect())) == want


def test_no_batches_and_wrong_queries(spark):
    nested = "select url from requests where status > (select avg(status) from requests)"
    empty = run_per_batch(_requests(spark, []), nested)
    assert empty.columns == ["batch_time", "url"] and empty.collect() == []
    with pytest.raises(AnalysisException):
        run_per_batch(_requests(spark), "select missing from requests")
