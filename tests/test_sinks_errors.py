"""Writers, stage re-reads and the error paths of the jobs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from builders import bench_df, lines_df
from tessera.operators import benchmark as bm
from tessera.plans import correlation, files, index, stages
from tessera.sources import sinks
from tessera.sources.price_files import load_consolidated_lines


def test_tsv_lines_format(spark, tmp_out):
    df = spark.createDataFrame(
        [("BBB", 14, 0.0078125), ("AAA", 12, -0.0000004), ("CCC", 13, 0.5)],
        "ticker string, months_correlated bigint, pearson_correlation double",
    )
    path = f"{tmp_out}/tsv"
    sinks.write_tsv(df, path)
    sinks.write_tsv(df, path)
    lines = [r.line for r in sinks.read_lines(spark, path).collect()]
    assert sorted(lines) == ["AAA\t12\t-0.000000", "BBB\t14\t0.007813", "CCC\t13\t0.500000"]


def test_single_csv_file_round_trips(spark, tmp_out):
    df = spark.createDataFrame([("2000-01", 1e-7), ("2000-02", 1 / 3), ("2000-03", -12.5)],
                               "month string, monthly_return_pct double").repartition(3)
    path = f"{tmp_out}/csv"
    sinks.write_csv(df, path, single_file=True)
    parts = [p for p in glob.glob(f"{path}/part-*") if os.path.getsize(p) > 0]
    assert len(parts) == 1
    back = sinks.read_returns_stage(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_stage_reader_reads_every_part(spark, tmp_out):
    df = spark.createDataFrame([(f"2000-{m:02d}", float(m)) for m in range(1, 13)], "month string, monthly_return_pct double")
    df.repartition(4).write.option("header", True).csv(f"{tmp_out}/stage")
    assert sinks.read_returns_stage(spark, f"{tmp_out}/stage").count() == 12


def test_stage_reader_fails_on_missing_or_empty_folder(spark, tmp_out):
    with pytest.raises(FileNotFoundError):
        sinks.read_returns_stage(spark, f"{tmp_out}/absent")
    os.makedirs(f"{tmp_out}/empty")
    open(f"{tmp_out}/empty/_SUCCESS", "w").close()
    with pytest.raises(FileNotFoundError):
        sinks.read_returns_stage(spark, f"{tmp_out}/empty")


def test_replace_table_on_rerun(spark, tmp_out):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    sinks.replace_table(a, "rerun_check", f"{tmp_out}/t")
    got = sinks.replace_table(b, "rerun_check", f"{tmp_out}/t")
    assert sorted(r.x for r in got.collect()) == [2, 3]


def test_sql_stages_are_named_tables(spark, sf001, tmp_out):
    result = stages.sql_correlation_stages(spark, sf001, root=tmp_out)
    for name in ("monthly_stocks", "joined_data", "feature_engineered_data", "final_correlation"):
        assert spark.catalog.tableExists(f"tessera.{name}")
    rows = result.collect()
    r = [row.pearson_correlation for row in rows]
    assert r == sorted(r, key=lambda v: (v is None, -(v or 0)))
    again = stages.sql_correlation_stages(spark, sf001, root=tmp_out)
    assert again.count() == len(rows)


def test_raw_file_job_fails_without_benchmark_file(spark, monkeypatch, tmp_out):
    lines = lines_df(spark, {"file:///l/AAA.csv": ["Date,Adj Close,Close,High,Low,Open,Volume", "2000-01-03,1,2,3,4,5,6"]})
    monkeypatch.setattr(correlation.tables, "price_lines", lambda spark, data_dir: lines)
    with pytest.raises(FileNotFoundError, match="RHPI_NSA.csv"):
        correlation.raw_file_correlation(spark, "unused", out_dir=f"{tmp_out}/out")


def test_rebase_fails_when_a_series_lacks_the_base(spark):
    rows = bench_df(spark, "A", [dt.date(2000, 1, 1), dt.date(2000, 2, 1)], [10, 11]).unionByName(
        bench_df(spark, "B", [dt.date(2000, 2, 1)], [5]))
    with pytest.raises(Exception, match="base month 2000-01"):
        bm.rebase_index(rows).collect()


def test_gap_check_reports_without_failing(spark):
    rows = bench_df(spark, "A", [dt.date(2000, 1, 1), dt.date(2000, 3, 1), dt.date(2000, 3, 15), dt.date(2000, 4, 1)],
                    [1, 2, 3, None])
    got = sorted((r.month, r.kind, r.n_rows) for r in bm.gap_check(rows).collect())
    assert got == [("2000-02", "missing", 0), ("2000-03", "multiple", 2), ("2000-04", "null_value", 1)]


def test_load_price_table_creates_database_and_table(spark, sf001):
    loaded = files.load_price_table(spark, sf001, table="stock_prices_check")
    assert spark.catalog.tableExists("tessera.stock_prices_check")
    first = loaded.count()
    assert files.load_price_table(spark, sf001, table="stock_prices_check").count() == first


def test_bulk_load_keeps_the_ticker_as_written_and_honours_quotes(spark):
    # made-up lines: white space before a ticker, and a comma inside quotes
    lines = ["header", " AA ,2000-01-03,1,2,3,4,5,6.0\r", '"B,B","2000-01-04","1","2","3","4","5","6"', " \r", "CC"]
    df = lines_df(spark, {"file:///l/combined_stocks_1.csv": lines})
    plain = [(r.ticker, r.adj_close, r.volume) for r in load_consolidated_lines(df).collect()]
    assert plain == [(" AA ", 1.0, 6), ('"B', None, None), ("CC", None, None)]
    quoted = [(r.ticker, r.trade_date and r.trade_date.day, r.volume) for r in load_consolidated_lines(df, '"').collect()]
    assert quoted == [(" AA ", 3, 6), ("B,B", 4, 6), ("CC", None, None)]


def test_returns_in_several_files_come_back_in_order(spark, sf001, tmp_out):
    months = [r.month for r in index.returns_distribution(spark, sf001, tmp_out, single_file=False).collect()]
    assert months == sorted(months) and len(set(months)) > 1


def test_revisions_are_batch_independent(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    header = "Date,Adj Close,Close,High,Low,Open,Volume"
    # made-up deliveries: the later file revises one day and repeats it
    first = {"file:///l/d1/AAA.csv": [header, "2000-01-03,1,1,1,1,1,1", "2000-01-04,2,2,2,2,2,2"]}
    later = {"file:///l/d2/AAA.csv": [header, "2000-01-04,9,9,,9,9,9", "2000-01-04,8,8,8,8,8,8"]}
    a = files.revision_rows(lines_df(spark, first, {"file:///l/d1/AAA.csv": t0}))
    b = files.revision_rows(lines_df(spark, later, {"file:///l/d2/AAA.csv": t1}))
    once = files.merge_revisions(None, a.unionByName(b))
    stepwise = files.merge_revisions(files.merge_revisions(None, a), b)
    again = files.merge_revisions(stepwise, b)

    def rows(df):
        return sorted((str(r.trade_date), r.close, r.high, r.source_path) for r in df.collect())

    assert rows(once) == rows(stepwise) == rows(again)
    assert rows(once) == [("2000-01-03 00:00:00", 1.0, 1.0, "file:///l/d1/AAA.csv"),
                          ("2000-01-04 00:00:00", 8.0, 8.0, "file:///l/d2/AAA.csv")]


def test_index_job_writes_one_csv(spark, sf001, tmp_out):
    out = index.equal_weight_index(spark, f"{sf001}", out_dir=f"{tmp_out}/idx")
    parts = [p for p in glob.glob(f"{tmp_out}/idx/part-*") if os.path.getsize(p) > 0]
    assert len(parts) == 1
    row = [r for r in out.collect() if r.month == "2000-01"]
    assert row and row[0].stock_index == 100.0


def test_revision_upserts_into_a_stored_table(spark, tmp_out):
    t = [dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (1, 2, 3)]
    header = "Date,Adj Close,Close,High,Low,Open,Volume"
    # made-up deliveries of two tickers, the second one revising a day of the first
    deliveries = [
        ({"file:///l/d1/AAA.csv": [header, "2000-01-03,1,1,1,1,1,1", "2000-02-01,2,2,2,2,2,2"]}, t[0]),
        ({"file:///l/d2/AAA.csv": [header, "2000-02-01,5,5,5,5,5,5"]}, t[1]),
        ({"file:///l/d3/BBB.csv": [header, "2000-01-03,7,7,7,7,7,7"]}, t[2]),
    ]
    frames = [files.revision_rows(lines_df(spark, f, {p: when for p in f})) for f, when in deliveries]
    one_by_one, all_at_once = f"{tmp_out}/a", f"{tmp_out}/b"
    for frame in frames:
        files.upsert_revisions(frame, one_by_one)
    files.upsert_revisions(frames[1], one_by_one)
    files.upsert_revisions(frames[0].unionByName(frames[1]).unionByName(frames[2]), all_at_once)

    def rows(path):
        return sorted((r.ticker, str(r.trade_date), r.close, r.source_path) for r in spark.read.parquet(path).collect())

    assert rows(one_by_one) == rows(all_at_once) == [
        ("AAA", "2000-01-03 00:00:00", 1.0, "file:///l/d1/AAA.csv"),
        ("AAA", "2000-02-01 00:00:00", 5.0, "file:///l/d2/AAA.csv"),
        ("BBB", "2000-01-03 00:00:00", 7.0, "file:///l/d3/BBB.csv"),
    ]
