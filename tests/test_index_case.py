"""Hand-built index case: month-end picks, the pooled trim, compounding, rebasing and the comparison."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import bench_df, prices_df
from tessera.operators import benchmark as bm
from tessera.operators import indices as ix
from tessera.plans import index

# Month-end prices from 1999-11 to 2000-02 per series.
MONTH_ENDS = {
    "A": [100, 110, 121, 108.9],
    "B": [50, 50, 55, 55],
    "C": [10, 10.5, 10.5, 42],
}
LAST_DAYS = [dt.date(1999, 11, 30), dt.date(1999, 12, 31), dt.date(2000, 1, 31), dt.date(2000, 2, 29)]


def _prices(spark):
    rows = []
    for ticker, prices in MONTH_ENDS.items():
        for day, price in zip(LAST_DAYS, prices):
            # an earlier day with another price, which the month-end pick must skip
            early = dt.datetime(day.year, day.month, 10)
            rows.append((ticker, early, price * 3.0, None, None, None, None, 1))
            rows.append((ticker, dt.datetime(day.year, day.month, day.day), float(price), None, None, None, None, 1))
            # an intraday snapshot on the last day with a lower price: the highest wins
            rows.append((ticker, dt.datetime(day.year, day.month, day.day, 12), price - 1.0, None, None, None, None, 1))
    return prices_df(spark, rows)


@pytest.fixture(scope="module")
def built(spark):
    returns = index.panel_returns(_prices(spark))
    trimmed = index.trimmed(returns)
    idx = {r.month.strftime("%Y-%m"): r for r in index.index_from_returns(trimmed).collect()}
    bench = bench_df(spark, "RHPI_SA", [dt.date(1999, 12, 1), dt.date(2000, 1, 1), dt.date(2000, 3, 1)],
                     [198, 200, 204])
    rebased = index.benchmark_rebased(bench)
    comparison = index.compare(index.index_from_returns(trimmed), rebased)
    return returns, trimmed, idx, comparison


def test_returns_and_trim(built):
    returns, trimmed, _, _ = built
    assert returns.count() == 9
    kept = sorted(round(r.return_pct, 9) for r in trimmed.collect())
    assert kept == sorted([10.0, 10.0, -10.0, 0.0, 10.0, 0.0, 5.0, 0.0])


def test_index_values(built):
    _, _, idx, _ = built
    assert idx["1999-12"].avg_return == pytest.approx(5.0)
    assert idx["2000-01"].avg_return == pytest.approx(20 / 3)
    assert idx["2000-02"].avg_return == pytest.approx(-5.0)
    assert idx["1999-12"].cum_growth == pytest.approx(1.05)
    assert idx["2000-01"].cum_growth == pytest.approx(1.12)
    assert idx["2000-02"].cum_growth == pytest.approx(1.064)
    assert idx["1999-12"].stock_index == pytest.approx(93.75)
    assert idx["2000-01"].stock_index == 100.0
    assert idx["2000-02"].stock_index == pytest.approx(95.0)


def test_comparison_keeps_shared_months(built):
    _, _, _, comparison = built
    rows = {r.month.strftime("%Y-%m"): (r.stock_index, r.housing_index) for r in comparison.collect()}
    assert sorted(rows) == ["1999-12", "2000-01"]
    assert rows["1999-12"] == (pytest.approx(93.75), pytest.approx(99.0))
    assert rows["2000-01"] == (100.0, 100.0)


def test_base_month_without_return_fails(spark, built):
    _, trimmed, _, _ = built
    with pytest.raises(Exception, match="base month 1999-11"):
        index.index_from_returns(trimmed, "1999-11").collect()


def test_missing_base_value_fails(spark):
    bench = bench_df(spark, "RHPI_SA", [dt.date(1999, 12, 1)], [198])
    with pytest.raises(Exception, match="base month 2000-01"):
        bm.lookup_base_value(bench).collect()
    zero = bench_df(spark, "RHPI_SA", [dt.date(2000, 1, 1)], [0])
    with pytest.raises(Exception, match="no usable value"):
        bm.lookup_base_value(zero).collect()


def test_non_positive_multiplier_fails(spark):
    rows = spark.createDataFrame([(dt.date(2000, 1, 1), -100.0), (dt.date(2000, 2, 1), 5.0)], "month date, avg_return double")
    with pytest.raises(Exception, match="multiplier"):
        ix.cumulative_growth(rows).collect()
