"""Peers, betas, gaps and spikes against plain pandas versions over a whole price table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tessera.plans import index, structure
from tessera.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(spark, data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def closes(spark, data):
    rows = tables.daily_prices(spark, data).select("ticker", "trade_date", "close").toPandas()
    return rows[rows.ticker.notna() & rows.trade_date.notna() & np.isfinite(rows.close)].drop_duplicates()


@pytest.fixture(scope="module")
def returns(spark, data):
    """One-month returns as a table of months by tickers, from other jobs' rows."""
    kept = index.filter_iqr_outliers(spark, data).toPandas()
    value = next(c for c in kept.columns if c not in ("ticker", "month"))
    priced = {(r.ticker, pd.Period(r.month, "M")) for r in index.month_end_price(spark, data).collect()}
    kept["month"] = [pd.Period(m, "M") for m in kept.month]
    kept = kept[[(t, m - 1) in priced for t, m in zip(kept.ticker, kept.month)]]
    return kept.pivot(index="month", columns="ticker", values=value)


@pytest.fixture(scope="module")
def housing(spark, data):
    rows = tables.home_price_index(spark, data).where("series_code = 'RHPI_SA' and value is not null").toPandas()
    rows = rows.sort_values(["observation_date", "value"])
    value = rows.groupby([pd.Period(d, "M") for d in rows.observation_date]).value.last()
    return pd.Series({m: (v / value[m - 1] - 1) * 100 for m, v in value.items() if m - 1 in value.index})


def best_peers(returns, k=10, least=100):
    out = {}
    for a in returns:
        found = []
        for b in returns:
            both = returns[[a, b]].dropna() if a != b else ()
            if len(both) >= least and np.ptp(both[a]) > 0 and np.ptp(both[b]) > 0:
                found.append((-round(np.corrcoef(both[a], both[b])[0, 1], 12), b, len(both)))
        out.update({(a, rank): (b, n, pytest.approx(-r, abs=1e-9)) for rank, (r, b, n) in enumerate(sorted(found)[:k], 1)})
    return out


def test_peers_match_all_pairs(spark, data, returns, monkeypatch):
    monkeypatch.setattr("tessera.operators.peers.BLOCK_TICKERS", 7)
    rows = structure.peer_tickers(spark, data).collect()
    assert {(r.ticker, r["rank"]): (r.peer, r.n_months, r.correlation) for r in rows} == best_peers(returns)


def test_betas_match_least_squares(spark, data, returns, housing):
    found = {r.ticker: r for r in structure.market_adjusted_housing_beta(spark, data).collect()}
    expected = set()
    for ticker in returns:
        rest = returns.drop(columns=ticker).mean(axis=1)
        rows = pd.DataFrame({"r": returns[ticker], "m": rest, "h": housing}).dropna()
        x = np.column_stack([np.ones(len(rows)), rows.m, rows.h])
        if len(rows) < 12 or np.linalg.matrix_rank(x) < 3:
            continue
        expected.add(ticker)
        beta, rss = np.linalg.lstsq(x, rows.r, rcond=None)[:2]
        error = np.sqrt(rss[0] / (len(rows) - 3) * np.linalg.inv(x.T @ x)[2, 2])
        r = found[ticker]
        assert (r.n_months, r.market_beta, r.housing_beta) == (len(rows), pytest.approx(beta[1], rel=1e-6), pytest.approx(beta[2], rel=1e-6))
        assert r.housing_t == pytest.approx(beta[2] / error, rel=1e-6)
        assert r.r_squared == pytest.approx(1 - rss[0] / ((rows.r - rows.r.mean()) ** 2).sum(), abs=1e-8)
    assert set(found) == expected


def test_peer_groups_match_means_of_members(spark, data, returns, housing):
    groups = {}
    for (ticker, _), (peer, *_) in best_peers(returns).items():
        groups.setdefault(ticker, [ticker]).append(peer)
    expected = {}
    for ticker, members in groups.items():
        rows = pd.DataFrame({"g": returns[members].mean(axis=1), "o": returns[ticker], "h": housing}).dropna()
        if len(rows) >= 12:
            expected[ticker] = (len(members), len(rows), *(pytest.approx(rows[c].corr(rows.h), abs=1e-9) for c in "go"))
    assert {r[0]: tuple(r)[1:] for r in structure.peer_group_correlation(spark, data).collect()} == expected


def test_gaps_match_a_walk_over_market_days(spark, data, closes):
    day = closes.trade_date.dt.normalize()
    traded = {t: set(d) for t, d in day.groupby(closes.ticker)}
    listed = {t: (min(d), max(d)) for t, d in traded.items()}
    market = [d for d in sorted(set(day)) if 2 * sum(d in s for s in traded.values()) >= sum(a <= d <= b for a, b in listed.values())]
    expected = set()
    for ticker, (first, last) in listed.items():
        gap = []
        for d in [*(d for d in market if first <= d <= last), None]:
            if d is not None and d not in traded[ticker]:
                gap.append(d)
            elif gap:
                lost = set(pd.period_range(gap[0], gap[-1], freq="M")) - {pd.Period(x, "M") for x in traded[ticker]}
                expected.add((ticker, gap[0].date(), gap[-1].date(), len(gap), len(lost)))
                gap = []
    rows = structure.find_trading_gaps(spark, data).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_spikes_match_medians_of_neighbours(spark, data, closes):
    expected = {}
    for ticker, rows in closes.groupby("ticker"):
        by_day = rows.groupby(rows.trade_date.dt.normalize()).close
        values = by_day.median()
        for i, d in enumerate(values.index):
            around = np.concatenate([values.values[max(0, i - 10) : i], values.values[i + 1 : i + 11]])
            if len(around) >= 10:
                level = np.median(around)
                for when, close in rows.loc[by_day.groups[d], ["trade_date", "close"]].values:
                    if abs(close - level) > 0.5 * abs(level):
                        expected[ticker, when, close] = (level, None if level == 0 else pytest.approx((close - level) / abs(level) * 100))
    found = structure.flag_price_spikes(spark, data).collect()
    assert {(r.ticker, pd.Timestamp(r.trade_date), r.close): (r.level, r.deviation_pct) for r in found} == expected
    assert len(found) == len(expected) > 0
