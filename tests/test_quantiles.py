"""Exact and approximate pooled quantiles against a brute-force computation."""

from __future__ import annotations

import math
import random

import pytest

from plans import plan_text
from tessera.operators import quantiles as qt


def _discrete(values, p):
    s = sorted(values)
    return s[max(math.ceil(p * len(s)), 1) - 1]


@pytest.mark.parametrize("seed,n,partitions", [(1, 1, 3), (2, 7, 2), (3, 500, 8), (4, 2000, 13), (5, 64, 64)])
def test_exact_quantiles_match_brute_force(spark, seed, n, partitions):
    rnd = random.Random(seed)
    values = [float(rnd.choice([rnd.gauss(0, 5), 0.0, 1.5, -2.0])) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double").repartition(5)
    row = qt.discrete_quantiles(df, "x", (0.25, 0.5, 0.75), ("a", "b", "c"), partitions=partitions).collect()[0]
    assert (row.a, row.b, row.c) == (_discrete(values, 0.25), _discrete(values, 0.5), _discrete(values, 0.75))


def test_exact_quantiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    row = qt.discrete_quantiles(df, "x").collect()[0]
    assert row.q1 is None and row.q3 is None


def test_exact_quantiles_match_percentile_disc(spark):
    rnd = random.Random(9)
    df = spark.createDataFrame([(float(rnd.randint(-50, 50)),) for _ in range(3000)], "x double")
    ours = qt.discrete_quantiles(df, "x").collect()[0]
    builtin = df.selectExpr("percentile_disc(0.25) WITHIN GROUP (ORDER BY x) AS a",
                            "percentile_disc(0.75) WITHIN GROUP (ORDER BY x) AS b").collect()[0]
    assert (ours.q1, ours.q3) == (builtin.a, builtin.b)


def test_ranges_are_read_from_one_checkpoint(spark):
    df = spark.range(1000).selectExpr("cast(id % 97 as double) as x")
    text = plan_text(qt.discrete_quantiles(df, "x"))
    assert "rangepartitioning" not in text and "Scan ExistingRDD" in text, "both branches must read the same stored ranges"


def test_approx_quartiles_within_rank_error(spark):
    rnd = random.Random(3)
    values = [rnd.gauss(0, 1) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    row = qt.quartiles(df, "x", exact=False).collect()[0]
    s = sorted(values)
    n = len(s)
    for q, p in ((row.q1, 0.25), (row.q3, 0.75)):
        rank_lo = sum(1 for v in s if v < q) + 1
        rank_hi = sum(1 for v in s if v <= q)
        assert rank_lo - 0.01 * n <= p * n <= rank_hi + 0.01 * n
    assert row.iqr == row.q3 - row.q1


def test_trim_keeps_fence_ends(spark):
    # quartiles 0 and 10, so the fences are -15 and 25
    values = [0.0] * 4 + [10.0] * 4 + [-15.0, 25.0, 25.0001, 300.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    kept = sorted(r.x for r in qt.trim_outside_fences(df, "x").collect())
    assert kept == [-15.0] + [0.0] * 4 + [10.0] * 4 + [25.0]


def test_row_positions_match_a_global_sort(spark):
    from pyspark.sql import functions as F

    from tessera.operators.ranking import competition_rank, row_positions

    rnd = random.Random(11)
    rows = [(f"t{i:04d}", rnd.choice([None, 0.5, -0.25, rnd.random()])) for i in range(700)]
    df = spark.createDataFrame(rows, "ticker string, r double").repartition(5)
    got = {r.ticker: r.position for r in row_positions(
        df, [F.col("r").desc_nulls_last(), F.col("ticker")], partitions=6).collect()}
    expected = sorted(rows, key=lambda t: (t[1] is None, -(t[1] or 0.0), t[0]))
    assert got == {t: i + 1 for i, (t, _) in enumerate(expected)}
    ranks = {r.ticker: r.rank for r in competition_rank(df, "r", "ticker").collect()}
    for t, v in rows:
        want = None if v is None else 1 + sum(1 for _, w in rows if w is not None and w > v)
        assert ranks[t] == want
