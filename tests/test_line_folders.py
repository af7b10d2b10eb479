"""Raw folders as line tables: files larger than a split, and headers that don't move the lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import lines_df
from tessera.plans import files, index
from tessera.sources import price_files as pf
from tessera.sources.lines import read_line_folder
from tessera.sources.schema_inference import infer_column_types
from tessera.streaming.jobs import refresh_monthly_stocks


@pytest.fixture()
def conf(spark):
    """Set session settings for one test."""
    before = {}

    def change(**settings):
        for key, value in settings.items():
            name = "spark.sql." + key.replace("_", ".")
            before.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        spark.conf.set(name, value)


def test_line_numbers_of_files_read_in_splits(spark, tmp_path, conf):
    texts = {
        "large.csv": "".join(f"line {i} {'x' * (i % 90)}\r\n" for i in range(1, 20_001)),
        "no_end.csv": "a\n\n\nb",
        "one.csv": "only\n",
        "empty.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    conf(files_maxPartitionBytes="100000")
    lines = read_line_folder(spark, str(tmp_path), "*.csv")
    found = {}
    for r in lines.orderBy("line_no").collect():
        found.setdefault(r.file_path.rsplit("/", 1)[1], []).append((r.line_no, r.line))
    for name, text in texts.items():
        wanted = text.removesuffix("\n").split("\n") if text else []
        assert found.get(name, []) == list(enumerate(wanted, 1)), name
    read_by = spark.read.text(f"{tmp_path}/large.csv").select(F.spark_partition_id()).distinct().count()
    assert read_by > 5


def test_lines_are_not_shuffled_for_their_headers(spark, sf001, tmp_path, conf):
    # Lines that look larger than what Spark would send to all tasks, as a real folder's are.
    lines = files._asset_lines(spark, sf001)
    conf(autoBroadcastJoinThreshold="100000")
    assert lines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > 100_000
    for job in (pf.union_by_name, pf.parse_price_files):
        plan = job(lines)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    kinds = infer_column_types(lines)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(file_path" not in kinds


def test_the_caller_is_told_the_months_compared(spark, sf001, tmp_out):
    told = []
    rows = index.index_comparison(spark, sf001, out_dir=f"{tmp_out}/comparison", report=told.append)
    assert told == [f"months compared: {rows.count()}"]


def test_flat_prices_keep_their_value_as_mean_over_increments(spark, tmp_out):
    rows = [("FLAT", dt.datetime(2001, 5, d), 0.1) for d in range(1, 29)] + [("AB", dt.datetime(2001, 5, 1), 1.0), ("AB", dt.datetime(2001, 5, 2), 4.0)]
    prices = spark.createDataFrame(rows, "ticker string, trade_date timestamp_ntz, close double")
    for first, last in ((1, 3), (4, 20), (21, 28)):
        table = refresh_monthly_stocks(prices.where(F.dayofmonth("trade_date").between(first, last)), f"{tmp_out}/means")
    assert {r.ticker: r.monthly_avg_close for r in table.collect()} == {"FLAT": 0.1, "AB": 2.5}


def test_both_feed_outputs_come_from_one_write(spark, sf001, tmp_out):
    both = files.split_mixed_feed(spark, sf001, out_dir=f"{tmp_out}/feed")
    assert both.columns == ["kind", "series", "day", "month", "value"]
    kinds = {r.kind: r["count"] for r in both.groupBy("kind").count().collect()}
    assert {k: spark.read.parquet(f"{tmp_out}/feed/kind={k}").count() for k in ("price", "benchmark")} == kinds
    header = "Date,Adj Close,Close,High,Low,Open,Volume"
    assert pf.union_by_name(lines_df(spark, {"file:///l/A.csv": [header, "2000-01-03,1,2,3,4,5,6"]})).count() == 1
