"""Hand-built correlation cases: thresholds, flat series, gaps, zero prices and benchmark holes."""

from __future__ import annotations

import numpy as np
import pytest

from builders import bench_df, months, price_rows, prices_df
from tessera.operators import benchmark as bm
from tessera.operators.prices import monthly_mean_by_start
from tessera.plans.correlation import join_first, lag_first

BENCH = [100, 101, 103, 102, 105, 107, 106, 110, 111, 109, 113, 116, 115, 119, 120]
MIX = [10, 12, 11, 13, 12, 15, 14, 14, 17, 16, 18, 17, 20, 19, 22]
MONTHS = months("2000-01", 15)
JUNE = 5  # index of 2000-06


def _series():
    pos = [2 * b for b in BENCH]
    zero = list(pos)
    zero[JUNE] = 0
    gap_months = [m for i, m in enumerate(MONTHS) if i != JUNE]
    gap_values = [v for i, v in enumerate(MIX) if i != JUNE]
    return {
        "POS": (MONTHS, pos),
        "MIX": (MONTHS, MIX),
        "EDGE": (MONTHS[:13], MIX[:13]),
        "SHORT": (MONTHS[:12], MIX[:12]),
        "FLAT": (MONTHS, [50] * 15),
        "GAP": (gap_months, gap_values),
        "ZERO": (MONTHS, zero),
    }


def _run(spark, bench_months, bench_values, tickers=None):
    rows = []
    for ticker, (days, closes) in _series().items():
        if tickers is None or ticker in tickers:
            # two rows a month: the monthly mean is the listed value
            rows += price_rows(ticker, days, [c - 1 for c in closes])
            rows += price_rows(ticker, [d.replace(day=15) for d in days], [c + 1 for c in closes])
    monthly = monthly_mean_by_start(prices_df(spark, rows))
    bench = bm.series_months(bench_df(spark, "B", bench_months, bench_values), "B")
    jf = {r.ticker: (r.months_correlated, r.pearson_correlation) for r in join_first(monthly, bench).collect()}
    lf = {r.ticker: (r.months_correlated, r.pearson_correlation) for r in lag_first(monthly, bench).collect()}
    return jf, lf


def _brute_force(xs, ys):
    x, y = np.array(xs, dtype=float), np.array(ys, dtype=float)
    cov = ((x - x.mean()) * (y - y.mean())).mean()
    return cov / np.sqrt(x.var() * y.var())


def _changes(values):
    return [(b - a) / a for a, b in zip(values[:-1], values[1:])]


EXPECTED = {
    # ticker: (join-first (n, r), lag-first (n, r)); None means no row
    "POS": ((14, 1.0), (14, 1.0)),
    "MIX": ((14, -0.194707), (14, -0.194707)),
    "EDGE": ((12, -0.114194), (12, -0.114194)),
    "SHORT": (None, None),
    "FLAT": ((14, None), None),
    "GAP": ((13, -0.395037), (13, -0.395037)),
    "ZERO": ((13, 0.000167), (13, 0.000167)),
}


@pytest.fixture(scope="module")
def results(spark):
    return _run(spark, MONTHS, BENCH)


@pytest.mark.parametrize("ticker", sorted(EXPECTED))
def test_join_first_and_lag_first(results, ticker):
    jf, lf = results
    for got, want in ((jf.get(ticker), EXPECTED[ticker][0]), (lf.get(ticker), EXPECTED[ticker][1])):
        if want is None:
            assert got is None
            continue
        assert got[0] == want[0]
        if want[1] is None:
            assert got[1] is None
        else:
            assert got[1] == pytest.approx(want[1], abs=1e-6)


def test_mix_matches_brute_force(results):
    jf, _ = results
    assert jf["MIX"][1] == pytest.approx(_brute_force(_changes(MIX), _changes(BENCH)), rel=1e-12)


def test_benchmark_hole_separates_the_methods(spark):
    hole_months = [m for i, m in enumerate(MONTHS) if i != JUNE]
    hole_values = [v for i, v in enumerate(BENCH) if i != JUNE]
    jf, lf = _run(spark, hole_months, hole_values, tickers={"MIX"})
    assert jf["MIX"][0] == 13
    assert jf["MIX"][1] == pytest.approx(-0.395037, abs=1e-6)
    assert lf["MIX"][0] == 12
    assert lf["MIX"][1] == pytest.approx(-0.389049, abs=1e-6)


def test_correlation_is_scale_invariant(spark):
    rows = price_rows("A", MONTHS, MIX) + price_rows("B", MONTHS, [v * 37.5 for v in MIX])
    monthly = monthly_mean_by_start(prices_df(spark, rows))
    bench = bm.series_months(bench_df(spark, "B", MONTHS, BENCH), "B")
    r = {row.ticker: row.pearson_correlation for row in join_first(monthly, bench).collect()}
    assert r["A"] == pytest.approx(r["B"], rel=1e-12)
    assert -1.0 <= r["A"] <= 1.0


def test_non_finite_and_missing_closes_are_ignored(spark):
    rows = price_rows("A", MONTHS, MIX)
    rows += price_rows("A", [d.replace(day=20) for d in MONTHS], [float("nan")] * 15)
    rows += price_rows("A", [d.replace(day=21) for d in MONTHS], [float("inf")] * 15)
    rows += price_rows("A", [d.replace(day=22) for d in MONTHS], [None] * 15)
    rows += [("A", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1)]
    monthly = monthly_mean_by_start(prices_df(spark, rows))
    bench = bm.series_months(bench_df(spark, "B", MONTHS, BENCH), "B")
    (row,) = join_first(monthly, bench).collect()
    assert row.months_correlated == 14
    assert row.pearson_correlation == pytest.approx(-0.194707, abs=1e-6)


def test_benchmark_revision_latest_date_wins(spark):
    import datetime as dt

    days = [dt.date(2000, 1, 1), dt.date(2000, 1, 15), dt.date(2000, 2, 1), dt.date(2000, 2, 1)]
    rows = bm.benchmark_per_month(bench_df(spark, "B", days, [100.0, 101.0, 5.0, 7.0])).collect()
    assert {(r.month, r.value) for r in rows} == {("2000-01", 101.0), ("2000-02", 7.0)}
