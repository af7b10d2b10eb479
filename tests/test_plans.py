"""Plan shape: pruned scans with pushed filters, broadcast benchmark joins, no Python in the hot path."""

from __future__ import annotations

import pytest

from plans import plan_text
from tessera.plans import correlation, files, index, quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def join_first_plan(spark, sf001):
    df = correlation.correlation_join_first(spark, sf001)
    df.collect()
    return plan_text(df)


def test_scan_reads_only_needed_columns(join_first_plan):
    assert "ReadSchema: struct<ticker:string,trade_date:timestamp_ntz,close:double>" in join_first_plan
    assert "PushedFilters: [IsNotNull(trade_date), IsNotNull(close)]" in join_first_plan


def test_benchmark_is_broadcast(join_first_plan):
    assert "BroadcastHashJoin" in join_first_plan
    assert "SortMergeJoin" not in join_first_plan


def test_daily_rows_are_combined_before_the_shuffle(join_first_plan):
    assert "partial_avg" in join_first_plan


@pytest.mark.parametrize("job", [
    correlation.correlation_lag_first,
    correlation.correlation_by_benchmark_series,
    index.monthly_return_pct,
    index.month_end_price,
    quality.price_quality_profile,
    files.ingest_price_lines,
    files.parse_numbers,
])
def test_no_python_in_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_month_end_combines_before_the_shuffle(spark, sf001):
    text = plan_text(index.month_end_price(spark, sf001))
    assert "partial_max" in text
    assert "Window" not in text
