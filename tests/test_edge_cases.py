"""Hand-made rows for cases where a result must be null, absent, ordered or an error."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import bench_df, months, price_rows, prices_df
from tessera.functions.numbers import fixed6
from tessera.operators import benchmark as bm
from tessera.operators.correlation import rolling_correlation
from tessera.operators.indices import cumulative_growth
from tessera.operators.prices import monthly_mean_by_start, monthly_volume_profile
from tessera.plans import columns
from tessera.plans.correlation import join_first, lag_first


def test_price_that_never_moves_has_no_correlation(spark):
    starts = months("2000-01", 24)
    days = [m + dt.timedelta(days=d) for i, m in enumerate(starts) for d in range(3 + i % 5)]
    monthly = monthly_mean_by_start(prices_df(spark, price_rows("FLAT", days, [0.1] * len(days))))
    bench = bm.series_months(bench_df(spark, "X", starts, [100 + i * i % 7 for i in range(24)]), "X")
    assert [r.pearson_correlation for r in join_first(monthly, bench, 12).collect()] == [None]
    assert lag_first(monthly, bench, 12).count() == 0


def test_base_checks_run_even_for_a_count(spark):
    index = bench_df(spark, "RHPI_SA", months("2000-02", 3), [1, 2, 3])
    with pytest.raises(Exception, match="no usable value"):
        bm.lookup_base_value(index, "RHPI_SA").count()
    both = index.union(bench_df(spark, "EMPTY", months("2000-01", 2), [None, None]))
    with pytest.raises(Exception, match="no usable value"):
        bm.rebase_index(both, "2000-02").count()
    lost = spark.createDataFrame([("2000-01", -100.0)], "month string, avg_return double")
    with pytest.raises(Exception, match="not positive"):
        cumulative_growth(lost).count()


def test_missing_number_is_no_text(spark):
    rows = spark.createDataFrame([(None,), (-0.25,)], "r double").select(fixed6("r")).collect()
    assert [r[0] for r in rows] == [None, "-0.250000"]


def test_monthly_means_are_listed_by_ticker_and_month(spark, sf001):
    keys = [(r.ticker, r.month) for r in columns.sort_by_key(spark, sf001).collect()]
    assert keys == sorted(keys) and len(set(keys)) == len(keys) > 1


def test_volume_counts_a_record_once(spark):
    rows = [
        ("A", dt.datetime(2000, 1, 3), 5),
        ("A", dt.datetime(2000, 1, 3), 7),
        ("A", dt.datetime(2000, 1, 3, 16), 1),
        ("A", dt.datetime(2000, 1, 4), 0),
        ("A", dt.datetime(2000, 1, 5), None),
        ("A", None, 9),
    ]
    got = monthly_volume_profile(spark.createDataFrame(rows, "ticker string, trade_date timestamp_ntz, volume long"))
    assert [tuple(r) for r in got.collect()] == [("A", "2000-01", 8, 2, 0.5)]


def test_rolling_windows_start_at_the_first_pair(spark):
    rng = np.random.default_rng(0)
    x, y = rng.standard_normal((2, 20))
    x[8:] = 0.0
    dates = months("2000-01", 20)
    rows = [("A", d, float(a), float(b)) for i, (d, a, b) in enumerate(zip(dates, x, y)) if i != 5]
    got = rolling_correlation(spark.createDataFrame(rows, "ticker string, month date, x double, y double"), 6, 5)
    found = {r.month: (r.n_pairs, r.pearson_correlation) for r in got.collect()}
    assert set(found) == set(dates[6:])
    used = [1, 2, 3, 4, 6]
    assert found[dates[6]] == (5, pytest.approx(np.corrcoef(x[used], y[used])[0, 1]))
    assert found[dates[19]] == (6, None)
