"""Ties, thresholds and statuses of the report tables, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from builders import price_rows, prices_df
from tessera.operators import correlation as corr
from tessera.operators import prices as px

SCHEMA = "ticker string, months_correlated long, pearson_correlation double"


def test_top_correlated_breaks_ties_by_ticker_and_needs_support(spark):
    rows = [("D", 100, 0.5), ("B", 100, 0.5), ("C", 99, 0.9), ("A", 400, 0.5), ("E", 100, None), ("F", 150, 0.6), ("G", 150, -0.9)]
    stats = spark.createDataFrame(rows, SCHEMA)
    assert [(r.ticker, r["rank"]) for r in corr.top_correlated(stats, 3).collect()] == [("F", 1), ("A", 2), ("B", 3)]
    assert [r.ticker for r in corr.top_correlated(stats).collect()] == ["F", "A", "B", "D", "G"]


def test_reconcile_ranks_ties_alike_and_names_every_status(spark):
    a = [("BOTH", 20, 0.5), ("TIE", 20, 0.5), ("FAR", 20, 0.1), ("NULLS", 20, None), ("HALF", 20, None), ("A", 20, 0.2)]
    b = [("BOTH", 20, 0.5000009), ("TIE", 20, 0.7), ("FAR", 20, 0.1000011), ("NULLS", 20, None), ("HALF", 20, 0.3), ("B", 20, None)]
    found = corr.reconcile(spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)).collect()
    assert {r.ticker: (r.rank_a, r.rank_b, r.status) for r in found} == {
        "BOTH": (1, 2, "match"),
        "TIE": (1, 1, "differ"),
        "A": (3, None, "only_a"),
        "FAR": (4, 4, "differ"),
        "NULLS": (None, None, "match"),
        "HALF": (None, 3, "differ"),
        "B": (None, None, "only_b"),
    }


def test_summary_counts_weak_links_below_the_cut_only(spark):
    rows = [("A", 99, 0.9), ("B", 100, 0.2), ("C", 100, -0.2), ("D", 12, 0.19), ("E", 12, -0.19), ("F", 300, None)]
    assert tuple(corr.summary(spark.createDataFrame(rows, SCHEMA)).first()) == (6, 0.2, 0.4)
    assert tuple(corr.summary(spark.createDataFrame(rows[5:], SCHEMA)).first()) == (1, None, None)


def test_histories_are_short_below_fifty_months(spark):
    def monthly(ticker, n):
        return price_rows(ticker, [dt.date(2000 + i // 12, 1 + i % 12, 5) for i in range(n)], [1] * n)

    # Twice in one month is one month; months without a usable close don't count.
    rows = monthly("LONG", 50) + monthly("SHORT", 49) + price_rows("SHORT", [dt.date(2000, 1, 6), dt.date(2009, 1, 6)], [2, None])
    found = {tuple(r) for r in px.history_profile(prices_df(spark, rows)).collect()}
    assert found == {("LONG", 50, False), ("SHORT", 49, True)}


def test_quality_counts(spark):
    day = dt.date(2001, 2, 3)
    rows = price_rows("A", [day, day, day, dt.date(2001, 2, 5), dt.date(2001, 2, 6), dt.date(2001, 2, 7)], [5, 5, 6, 0, -1, None])
    rows += price_rows("A", [dt.date(2001, 2, 8), dt.date(2001, 2, 8), dt.date(2001, 2, 9)], [float("nan"), float("nan"), float("inf")])
    rows += [("A", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1), ("B", None, None, None, None, None, None, None)]
    found = {r.ticker: tuple(r)[1:] for r in px.quality_profile(prices_df(spark, rows)).collect()}
    # rows, repeats, null dates, null closes, bad closes, zeros, negatives, days with several closes, first and last day
    assert found["A"] == (10, 2, 1, 1, 3, 1, 1, 1, day, dt.date(2001, 2, 9))
    assert found["B"] == (1, 0, 1, 1, 0, 0, 0, 0, None, None)
