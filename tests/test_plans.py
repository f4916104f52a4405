"""Physical plans: pruned scans, no row expansion, no Python in the hot path."""

from __future__ import annotations

import pytest

from tidewater.plans import logs, posts


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sliding_counts_do_not_expand_rows(spark, small_dir):
    plan = plan_text(logs.sliding_url_counts(spark, small_dir))
    assert "Expand" not in plan


@pytest.mark.parametrize("fn", [logs.top_urls, logs.error_alarm, logs.sessions, logs.hourly_status_counts,
                                posts.running_length_stats, logs.page_transitions])
def test_no_python_udf(spark, small_dir, fn):
    plan = plan_text(fn(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(logs.redelivery_report(spark, small_dir))
    assert "ReadSchema: struct<seq:bigint,segment:string>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = plan_text(logs.top_urls(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_filters_reach_the_scan(spark, small_dir):
    df = logs.access_log_table(spark, small_dir).where("seq < 100")
    assert "PushedFilters: [IsNotNull(seq), LessThan(seq,100)]" in plan_text(df)
