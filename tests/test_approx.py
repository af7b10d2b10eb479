"""Approximate jobs stay within their stated error, and are exact where the counts are small."""

from __future__ import annotations

import math

import oracle
from tessera.plans import index, quality

EXACT_BREADTH_SQL = """SELECT strftime(trade_date, '%Y-%m') AS month, count(DISTINCT ticker) AS n_tickers, count(*) AS n_rows
FROM daily_prices WHERE trade_date IS NOT NULL AND isfinite(close) GROUP BY 1"""

RETURNS_SQL = index.MONTHLY_RETURNS_SQL


def test_panel_breadth_is_exact_for_small_counts(spark, sf001):
    _, expected = oracle.duckdb_rows(sf001, EXACT_BREADTH_SQL)
    got = {r.month: (r.n_tickers, r.n_rows) for r in quality.approx_panel_breadth(spark, sf001).collect()}
    want = {m: (t, n) for m, t, n in expected}
    assert got.keys() == want.keys()
    for month, (tickers, rows) in want.items():
        assert got[month][1] == rows
        if tickers < 20:
            assert got[month][0] == tickers
        else:
            assert abs(got[month][0] - tickers) <= 0.05 * tickers


def test_approx_quartiles_within_one_percent_of_rank(spark, sf001):
    _, rows = oracle.duckdb_rows(sf001, RETURNS_SQL)
    values = sorted(r[2] for r in rows)
    n = len(values)
    q = index.approx_return_quartiles(spark, sf001).collect()[0]
    for value, p in ((q.q1, 0.25), (q.q3, 0.75)):
        lo = sum(1 for v in values if v < value) + 1
        hi = sum(1 for v in values if v <= value)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    assert q.iqr == q.q3 - q.q1


def test_approx_trim_keeps_exactly_the_rows_inside_its_fences(spark, sf001, tmp_out):
    _, rows = oracle.duckdb_rows(sf001, RETURNS_SQL)
    kept = index.approx_returns_distribution(spark, sf001, out_dir=f"{tmp_out}/approx").collect()
    values = [r[2] for r in rows]
    got = sorted(r.monthly_return_pct for r in kept)
    lo, hi = min(got), max(got)
    inside = sorted(v for v in values if lo <= v <= hi)
    assert got == inside
    assert not math.isnan(lo)
