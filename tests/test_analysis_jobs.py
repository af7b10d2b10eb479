"""Lags, significance, slumps, corrections, delivery changes and type inference on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from builders import bench_df, lines_df, months, price_rows, prices_df
from tessera.operators import benchmark as bm
from tessera.operators import changes as ch
from tessera.operators import correlation as corr
from tessera.operators.indices import drawdowns
from tessera.operators.prices import monthly_mean_by_start
from tessera.operators.revisions import delivery_changes
from tessera.plans import correlation
from tessera.sources import price_files as pf
from tessera.sources.schema_inference import infer_column_types

PANEL_HEADER = "Date,Adj Close,Close,High,Low,Open,Volume"
CORRECTION_HEADER = "Ticker,Name,Date,Adj Close,Close,High,Low,Open,Volume"


def test_lagged_changes_look_the_benchmark_up_at_both_shifted_ends(spark):
    bench = bm.series_months(bench_df(spark, "B", months("2000-01", 5), [100, 110, 0, 120, 150]), "B")
    # February is missing, so the only step spans two months
    monthly = monthly_mean_by_start(prices_df(spark, price_rows("A", [dt.date(2000, 1, 3), dt.date(2000, 3, 3)], [10, 15])))
    got = {r.lag_months: (r.x, r.y) for r in ch.lagged_step_changes(monthly, bench, 3).collect()}
    # the base of lag 2 is 0; other lags leave the benchmark's months
    assert got == {0: (0.5, -1.0), 1: (0.5, pytest.approx(120 / 110 - 1))}


def test_lag_zero_equals_the_unlagged_correlation(spark, sf001):
    lagged = correlation.lagged_correlation(spark, sf001).where("lag_months = 0").drop("lag_months").collect()
    plain = correlation.correlation_lag_first(spark, sf001).collect()
    assert {r[0]: r[1] for r in lagged} == {r[0]: r[1] for r in plain}
    assert {r[0]: r[2] for r in lagged} == pytest.approx({r[0]: r[2] for r in plain}, rel=1e-9)


@pytest.mark.parametrize("block", [2, 100_000])
def test_significance(spark, monkeypatch, block):
    monkeypatch.setattr(corr, "_RANKS_PER_BLOCK", block)
    rows = [("A", 103, 0.3), ("B", 103, 0.1), ("C", 103, -0.1), ("D", 12, 1.0), ("E", 50, None), ("F", 28, 0.02), ("G", 103, 0.29)]
    df = spark.createDataFrame(rows, "ticker string, months_correlated bigint, pearson_correlation double")
    got = {r.ticker: r for r in corr.significance(df).collect()}
    p = {t: 0.0 if r == 1 else math.erfc(abs(math.atanh(r)) * math.sqrt((n - 3) / 2)) for t, n, r in rows if r is not None}
    order = sorted(p, key=lambda t: (p[t], t))
    q = {t: min(p[u] * len(p) / (j + 1) for j, u in enumerate(order) if j >= i) for i, t in enumerate(order)}
    assert {t: r.p_value for t, r in got.items()} == pytest.approx(p)
    assert {t: r.q_value for t, r in got.items()} == pytest.approx(q)
    assert got["B"].q_value == got["C"].q_value
    assert (got["D"].ci_low, got["D"].ci_high) == (1.0, 1.0)
    assert got["A"].ci_low == pytest.approx(math.tanh(math.atanh(0.3) - 0.1959964))


def test_drawdowns(spark):
    values = [10, 12, 12, 9, 6, 6, 12, 15, 14]
    points = [("a", m, float(v)) for m, v in zip(months("2000-01", 9), values)] + [("b", m, 1.0) for m in months("2000-01", 3)]
    got = drawdowns(spark.createDataFrame(points, "label string, month date, value double")).orderBy("peak_month").collect()
    assert [tuple(r) for r in got] == [
        ("a", dt.date(2000, 3, 1), dt.date(2000, 5, 1), dt.date(2000, 7, 1), pytest.approx(-50)),
        ("a", dt.date(2000, 8, 1), dt.date(2000, 9, 1), None, pytest.approx((14 / 15 - 1) * 100)),
    ]


def test_corrections_with_quoted_fields(spark):
    # made-up lines with quotes, a carriage return, junk and a repeated header
    lines = [
        CORRECTION_HEADER,
        'AA,"Smith, ""Sons"" & Co",2000-01-03,1,2,3,4,5,6\r',
        '"BB","Ünal, Inc","2000-01-04","1.5","","3","4","5","7"',
        ",,,,,,,,",
        "  ",
        CORRECTION_HEADER,
        '"one, field"',
        "CC,x,2000-02-30,inf,n/a,1,1,1,1.5,extra",
    ]
    rows = pf.load_correction_lines(lines_df(spark, {"c.csv": lines})).orderBy("line_no").collect()
    day = dt.datetime
    assert [tuple(r)[2:] for r in rows] == [
        (2, "AA", 'Smith, "Sons" & Co', day(2000, 1, 3), 1.0, 2.0, 3.0, 4.0, 5.0, 6),
        (3, "BB", "Ünal, Inc", day(2000, 1, 4), 1.5, None, 3.0, 4.0, 5.0, 7),
        (4, *[None] * 9),
        (6, "Ticker", "Name", *[None] * 7),
        (7, "one, field", *[None] * 8),
        (8, "CC", "x", None, None, None, 1.0, 1.0, 1.0, None),
    ]


def test_delivery_changes(spark):
    files = {
        "1/AA.csv": [PANEL_HEADER, "2000-01-03,1,10,1,1,1,5", "2000-01-04,1,20,1,1,1,5", "2000-02-01,1,7,1,1,1,5"],
        # the day's last line counts; 10.0 is 10; one day is new, one loses its close
        "2/AA.csv": [PANEL_HEADER, "2000-01-03,9,9,9,9,9,9", "2000-01-03,1,10.0,1,1,2,5", "2000-01-04,1,,1,1,1,5", "2000-01-05,1,40,1,1,1,5"],
        "3/AA.csv": [PANEL_HEADER, "2000-02-01,1,,1,1,1,6"],
        "2/BB.csv": [PANEL_HEADER, "2000-01-03,1,10,1,1,1,5"],
    }
    modified = {path: dt.datetime(2024, 1, int(path[0]), tzinfo=dt.timezone.utc) for path in files}
    changes = delivery_changes(pf.parse_price_files(lines_df(spark, files, modified)))
    assert [tuple(r) for r in changes.orderBy("file_path").collect()] == [
        ("AA", "2/AA.csv", "2000-01", 2, 0, 1, 0, 0, 1, 0, 15.0, 25.0),
        ("AA", "3/AA.csv", "2000-02", 1, 0, 1, 0, 0, 0, 1, 7.0, None),
    ]


def test_inferred_column_types(spark):
    files = {
        "a.csv": ["﻿Day, n ,x,t", "2000-01-03,1,1,2000-01-03", "2000-01-04,+2,-.5e3,2000-01-03T10:00:00+01:00,extra", "", "2000-02-30"],
        "b.csv": ["n,x,empty", "null,NaN,", "9223372036854775807,9223372036854775808, NULL "],
    }
    rows = {r.column_name: tuple(r)[1:] for r in infer_column_types(lines_df(spark, files)).collect()}
    # type, then missing, bigint, double, date, timestamp and string values
    assert rows == {
        "Day": ("string", 0, 0, 0, 2, 0, 1),
        "n": ("bigint", 2, 3, 0, 0, 0, 0),
        "x": ("double", 1, 1, 3, 0, 0, 0),
        "t": ("timestamp", 1, 0, 0, 1, 1, 0),
        "empty": ("string", 2, 0, 0, 0, 0, 0),
    }
