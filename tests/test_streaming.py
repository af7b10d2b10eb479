"""Streaming jobs on small landing folders built by the test: restarts neither lose nor repeat input."""

from __future__ import annotations

import os
import time

import pytest

from tessera.sources import price_files as pf
from tessera.sources.lines import read_line_folder
from tessera.sources.tables import PRICE_TABLE_SCHEMA
from tessera.streaming import jobs
from tessera.operators.prices import monthly_mean

HEADER = "Date,Adj Close,Close,High,Low,Open,Volume"


def _write(folder, name, lines, crlf=False):
    os.makedirs(folder, exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(end.join(lines) + end)
    time.sleep(0.05)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_text_landing_stream_with_restart(spark, tmp_out):
    landing, table, ck = f"{tmp_out}/landing", f"{tmp_out}/table", f"{tmp_out}/ck"
    _write(f"{landing}/d1", "AAA.csv", [HEADER, "2000-01-03,1,2,3,4,5,6", "2000-01-04,1,,3,4,5,6"])
    _write(f"{landing}/d1", "B+C.csv", ["Date,Open,High,Low,Close,Adj Close,Volume", "2000-01-03,5,3,4,2,1,6"],
           crlf=True)
    _write(f"{landing}/d1", "^QQ.csv", [HEADER, "2000-01-05,1,2,3,4,5,6"])
    jobs.ingest_price_files(spark, f"{landing}/*", table, ck, fmt="text").awaitTermination()
    _write(f"{landing}/d2", "AAA.csv", [HEADER, "2000-02-01,7,7,7,7,7,7"])
    jobs.ingest_price_files(spark, f"{landing}/*", table, ck, fmt="text").awaitTermination()
    jobs.ingest_price_files(spark, f"{landing}/*", table, ck, fmt="text").awaitTermination()
    streamed = jobs.read_batches(spark, table).select(*PRICE_TABLE_SCHEMA.fieldNames())
    batch = pf.consolidate_price_files(read_line_folder(spark, f"{landing}/*"))
    assert _rows(streamed) == _rows(batch)
    assert len(_rows(streamed)) == 5
    assert {r.ticker for r in streamed.collect()} == {"AAA", "B+C", "^QQ"}


def test_monthly_mean_stream_counts_late_rows(spark, tmp_out):
    import datetime as dt

    landing, table, ck = f"{tmp_out}/landing", f"{tmp_out}/table", f"{tmp_out}/ck"
    first = [("A", dt.datetime(2000, 1, 3), 1.0, 10.0, 1.0, 1.0, 1.0, 1), ("A", dt.datetime(2000, 2, 3), 1.0, 20.0, 1.0, 1.0, 1.0, 1)]
    late = [("A", dt.datetime(2000, 1, 4), 1.0, 30.0, 1.0, 1.0, 1.0, 1), ("A", dt.datetime(2000, 1, 5), 1.0, float("nan"), 1.0, 1.0, 1.0, 1)]
    spark.createDataFrame(first, PRICE_TABLE_SCHEMA).write.mode("append").parquet(landing)

    def run():
        stream = jobs.table_stream(spark, landing, PRICE_TABLE_SCHEMA, max_files_per_trigger=1)
        jobs.monthly_mean_stream(spark, stream, table, ck).awaitTermination()

    run()
    spark.createDataFrame(late, PRICE_TABLE_SCHEMA).write.mode("append").parquet(landing)
    run()
    got = {(r.ticker, r.month): r.monthly_avg_close for r in spark.read.parquet(table).collect()}
    assert got == {("A", "2000-01"): 20.0, ("A", "2000-02"): 20.0}
    every = spark.read.parquet(landing)
    assert _rows(monthly_mean(every)) == sorted((t, m, v) for (t, m), v in got.items())


def test_month_end_finalize_drops_rows_behind_the_watermark(spark, tmp_out):
    import datetime as dt

    landing, sink, ck = f"{tmp_out}/landing", f"{tmp_out}/sink", f"{tmp_out}/ck"
    batches = [
        [("A", dt.datetime(2000, 1, 28), 5.0, 5.0, 1.0, 1.0, 1.0, 1), ("A", dt.datetime(2000, 1, 31), 6.0, 6.0, 1.0, 1.0, 1.0, 1)],
        [("A", dt.datetime(2000, 2, 2), 7.0, 7.0, 1.0, 1.0, 1.0, 1)],
        [("B", dt.datetime(2000, 2, 3), 4.0, 4.0, 1.0, 1.0, 1.0, 1)],
        [("A", dt.datetime(2000, 1, 31, 16), 9.0, 9.0, 1.0, 1.0, 1.0, 1), ("A", dt.datetime(2000, 3, 1), 8.0, 8.0, 1.0, 1.0, 1.0, 1)],
    ]
    for rows in batches:
        # one file per round, a second apart, so the stream reads the rounds in order
        spark.createDataFrame(rows, PRICE_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)
    stream = jobs.table_stream(spark, landing, PRICE_TABLE_SCHEMA, max_files_per_trigger=1)
    jobs.month_end_finalize_stream(spark, stream, sink, ck).awaitTermination()
    rows = spark.read.parquet(sink).collect()
    got = {r.month: (r.price, str(r.last_day)) for r in rows if r.ticker == "A"}
    # January is written with the batch after February's first; its late row then changes nothing,
    # and March stays open
    assert sorted((r.ticker, r.month) for r in rows) == [("A", "2000-01"), ("A", "2000-02"), ("B", "2000-02")]
    assert got["2000-01"] == (6.0, "2000-01-31")
    assert got["2000-02"] == (7.0, "2000-02-02")


def _files(table):
    return {os.path.join(where, name) for where, _, names in os.walk(table) for name in names if name.endswith(".parquet")}


def test_correlation_refresh_leaves_the_files_of_other_series_alone(spark, tmp_out):
    landing, out, ck = f"{tmp_out}/landing", f"{tmp_out}/out", f"{tmp_out}/ck"
    months = [f"{y}-{m:02}" for y in (2000, 2001) for m in range(1, 13)]

    def refresh():
        lines = jobs.line_stream(spark, landing, fmt="text")
        jobs.correlation_refresh_stream(spark, lines, out, ck).awaitTermination()
        return {r.ticker: r.months_correlated for r in spark.read.parquet(f"{out}/correlations").collect()}

    # Prices and index levels are made up for the test.
    _write(landing, "AAA.csv", [HEADER, *[f"{m}-03,1,{10 + i * i},3,4,5,6" for i, m in enumerate(months)]])
    _write(landing, "RHPI_NSA.csv", ["observation_date,RHPI_NSA", *[f"{m}-01,{100 + i % 5}" for i, m in enumerate(months)]])
    assert refresh() == {"AAA": 23}
    before = _files(f"{out}/monthly_state")
    _write(landing, "BBB.csv", [HEADER, *[f"{m}-03,1,{50 - i},3,4,5,6" for i, m in enumerate(months)]])
    assert refresh() == {"AAA": 23, "BBB": 23}
    after = _files(f"{out}/monthly_state")
    assert before < after and len(after) <= 3


def test_monthly_mean_stream_leaves_the_files_of_other_tickers_alone(spark, tmp_out):
    import datetime as dt

    landing, table, ck = f"{tmp_out}/landing", f"{tmp_out}/table", f"{tmp_out}/ck"

    def send(ticker, close):
        rows = [(ticker, dt.datetime(2000, m, 3), 1.0, close, 1.0, 1.0, 1.0, 1) for m in range(1, 13)]
        spark.createDataFrame(rows, PRICE_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = jobs.table_stream(spark, landing, PRICE_TABLE_SCHEMA)
        jobs.monthly_mean_stream(spark, stream, table, ck).awaitTermination()
        return _files(table)

    before = send("AAA", 10.0)
    after = send("BBB", 20.0)
    assert before < after and len(after) == 2
    means = {(r.ticker, r.month): r.monthly_avg_close for r in spark.read.parquet(table).collect()}
    assert len(means) == 24 and means["AAA", "2000-12"] == 10.0 and means["BBB", "2000-01"] == 20.0
