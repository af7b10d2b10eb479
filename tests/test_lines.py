"""Raw-line rules: dirty price lines, benchmark lines, mixed feeds, file names and header order."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import lines_df
from tessera.sources import price_files as pf
from tessera.functions.text import series_first_dot, series_stem

HEADER = "Date,Adj Close,Close,High,Low,Open,Volume"
PATH = "file:///landing/panel/2024-01-05/TEST.csv"

# Dirty lines as they occur in landing files (made up for the test).
DIRTY = [
    HEADER,
    "2000-01-03,9,10,11,8,9.5,100",
    "2000-01-04,9, 12 ",
    "2000-01-31 23:00:00-05:00,9,14,1,1,1,1",
    "2000-01-05,0,0,0,0,0,0",
    "Date,Adj Close,Close,High,Low,Open,Volume",
    "DATE,x,y",
    "",
    "   \t",
    ",,,",
    "2000-01-06,,,,,,",
    "2000,1,2",
    "2000-01-07,1,abc,1,1,1,1",
    "2000-01-08,1,NaN,1,1,1,1",
    "2000-01-09,1,inf,1,1,1,1",
    "2000-01-10,1,n/a,1,1,1,1",
    "2000-02-01,1,-3.5,1,1,1,1\r",
    "only,two",
]


@pytest.fixture(scope="module")
def dirty(spark):
    return lines_df(spark, {PATH: DIRTY})


def test_ingest_keeps_usable_lines(dirty):
    rows = sorted((r.ticker, r.month, r.close) for r in pf.ingest_price_lines(dirty).collect())
    assert rows == sorted([
        ("TEST", "2000-01", 10.0),
        ("TEST", "2000-01", 12.0),
        ("TEST", "2000-01", 14.0),
        ("TEST", "2000-01", 0.0),
        ("TEST", "2000-02", -3.5),
    ])


def test_quarantine_accounts_for_every_other_line(dirty):
    reasons = {r.line_no: r.reason for r in pf.quarantine_price_lines(dirty).collect()}
    assert reasons == {
        1: "header", 6: "header", 7: "header", 8: "blank", 9: "blank", 10: "no_close", 11: "no_close",
        12: "bad_date", 13: "bad_close", 14: "bad_close", 15: "bad_close", 16: "bad_close", 18: "short",
    }
    kept = pf.ingest_price_lines(dirty).count()
    assert kept + len(reasons) == len(DIRTY)


def test_close_text_parsing(dirty):
    parsed = {r.line_no: (r.raw, r.close) for r in pf.parse_close_fields(dirty).collect()}
    assert parsed[3] == (" 12 ", 12.0)
    assert parsed[11] == ("", None)
    assert parsed[14] == ("NaN", None)
    assert parsed[15] == ("inf", None)
    assert parsed[16] == ("n/a", None)
    assert 18 not in parsed


def test_benchmark_lines(spark):
    lines = lines_df(spark, {"file:///landing/panel/RHPI_NSA.csv": [
        "observation_date,X", "2000-01-01,100", "2000-02-01,.", "2000-03-01,1,2", "DATE,5", "2000-04-01,",
        "2000-01-15,101",
    ]})
    rows = sorted((str(r.observation_date), r.month, r.value) for r in pf.ingest_benchmark_lines(lines).collect())
    assert rows == [("2000-01-01", "2000-01", 100.0), ("2000-01-15", "2000-01", 101.0)]


def test_mixed_feed_routing(spark):
    lines = lines_df(spark, {"file:///landing/feed/combined_stocks-00000-000.csv": [
        "Ticker,Date,Adj Close,Close,High,Low,Open,Volume",
        "AAA,2000-01-03,1.5,2.5,3,1,2,100.0",
        "DATE,RHPI_SA",
        "2000-01-01,100",
        "x,1,2,3,4",
        ",,,,,,,",
        "Symbol,Date,Adj Close,Close,High,Low,Open,Volume",
        "AAA,2000-01-04,1.5,NaN,3,1,2,100.0",
    ]})
    rows = sorted((r.kind, r.series, str(r.day), r.month, r.value) for r in pf.split_mixed_feed(lines).collect())
    assert rows == [("benchmark", None, "2000-01-01", "2000-01", 100.0), ("price", "AAA", "2000-01-03", "2000-01", 2.5)]


def test_series_ids_from_file_names(spark):
    paths = ["file:///l/KLNM.B.csv", "file:///l/%5EPWZL.csv", "file:///l/AB+CD.csv", "file:///l/GBPJPY-X.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "file_path string")
    got = {r.file_path: (r.stem, r.dot) for r in df.select(
        "file_path", series_stem("file_path").alias("stem"), series_first_dot("file_path").alias("dot")).collect()}
    assert got == {
        paths[0]: ("KLNM.B", "KLNM"),
        paths[1]: ("^PWZL", "^PWZL"),
        paths[2]: ("AB+CD", "AB+CD"),
        paths[3]: ("GBPJPY-X", "GBPJPY-X"),
    }


def test_columns_align_by_header_name(spark):
    # two made-up deliveries with the columns in different orders, one header with a byte-order mark
    when = {
        "file:///l/d1/AAA.csv": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
        "file:///l/d1/BBB.csv": dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc),
    }
    lines = lines_df(spark, {
        "file:///l/d1/AAA.csv": ["\ufeffDate,Adj Close,Close,High,Low,Open,Volume", "2000-01-03,1,2,3,4,5,6"],
        "file:///l/d1/BBB.csv": ["Date,Open,High,Low,Close,Adj Close,Volume", "2000-01-03,5,3,4,2,1,6"],
    }, when)
    rows = {r.ticker: tuple(r)[1:] for r in pf.consolidate_price_files(lines).collect()}
    assert rows["AAA"] == rows["BBB"]
    assert rows["AAA"][1:] == (1.0, 2.0, 3.0, 4.0, 5.0, 6)
    text = {r.file_path: (r.date, r.open, r.close) for r in pf.union_by_name(lines).collect()}
    assert text["file:///l/d1/BBB.csv"] == ("2000-01-03", "5", "2")


def test_positional_scan_keeps_rows_of_nulls(spark):
    lines = lines_df(spark, {"file:///l/AAA.csv": [HEADER, ",,,", "2000-01-03,1,2", "x", "Date,a,b"]})
    rows = pf.scan_positional(lines).collect()
    assert len(rows) == 4
    assert rows[1].date == dt.date(2000, 1, 3) and rows[1].close == 2.0 and rows[1].high is None
    assert all(r.date is None for i, r in enumerate(rows) if i != 1)
