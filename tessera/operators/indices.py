"""Equal-weight market indices and their comparison with a benchmark.

After the cross-sectional mean an index has one row per month, a few hundred
rows in total, so its running product is an ordered window over that small
table; everything before it (returns, trimming, the mean) is distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.benchmark import BASE_MONTH, require_base


def cross_section_mean(returns: DataFrame, value_col: str = "return_pct") -> DataFrame:
    """Equal-weight mean return per month and the number of returns: ``month, avg_return, n_series``."""
    return returns.groupBy("month").agg(
        F.avg(value_col).alias("avg_return"), F.count(F.lit(1)).alias("n_series")
    )


def cumulative_growth(monthly_avg: DataFrame) -> DataFrame:
    """Compound ``1 + avg_return / 100`` over months in order, the first month included.

    Adds ``multiplier`` and ``cum_growth``.  The running product multiplies
    directly (no ``exp(sum(ln m))`` rounding); a multiplier at or below 0 would
    make the index meaningless, so the job fails on one.
    """
    m = F.lit(1.0) + F.col("avg_return") / F.lit(100.0)
    positive = F.when(m <= 0, F.raise_error(F.lit("a monthly multiplier is not positive")).cast("boolean"))
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_m = monthly_avg.where(F.coalesce(positive, F.lit(True))).select("*", m.alias("multiplier"))
    return with_m.select("*", F.product("multiplier").over(upto).alias("cum_growth"))


def rebase_growth(growth: DataFrame, base_month: str = BASE_MONTH, level: float = 100.0) -> DataFrame:
    """Add ``stock_index = cum_growth / cum_growth at the base month x level``; fails on a bad base."""
    base = require_base(growth.select("month", F.col("cum_growth").alias("value")), base_month)
    return (
        growth.crossJoin(F.broadcast(base))
        .withColumn("stock_index", F.try_divide(F.col("cum_growth"), F.col("base_value")) * F.lit(level))
        .drop("base_value")
    )


def equal_weight_index(returns: DataFrame, base_month: str = BASE_MONTH, value_col: str = "return_pct") -> DataFrame:
    """Mean return per month, compounded and rebased: ``month (date), avg_return, multiplier, cum_growth, stock_index``."""
    growth = cumulative_growth(cross_section_mean(returns, value_col))
    return rebase_growth(growth, base_month)


def join_indices(index: DataFrame, bench_rebased: DataFrame) -> DataFrame:
    """Months present in both series: ``month (date), stock_index, housing_index``."""
    return index.select("month", "stock_index").join(
        bench_rebased.select("month", F.col("rebased").alias("housing_index")), "month", "inner"
    )


def comparison_series(comparison: DataFrame) -> DataFrame:
    """Two labelled points per month (``stock_index``, ``housing_index``): ``date, label, value``."""
    long = comparison.select(
        F.col("month").alias("date"), "stock_index", "housing_index"
    ).unpivot("date", ["stock_index", "housing_index"], "label", "value")
    return long.orderBy("date", "label")


def index_change_correlation(comparison: DataFrame) -> DataFrame:
    """Pearson correlation of consecutive changes of two aligned monthly indices.

    For each month after the first, ``x = stock_index / previous - 1`` and ``y``
    likewise for ``housing_index``.  One row: ``n_pairs, pearson_correlation``.
    """
    w = Window.orderBy("month")
    changes = comparison.select(
        (F.try_divide(F.col("stock_index"), F.lag("stock_index").over(w)) - 1).alias("x"),
        (F.try_divide(F.col("housing_index"), F.lag("housing_index").over(w)) - 1).alias("y"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = changes.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_pop("x", "y").alias("cov"),
        (F.var_pop("x") * F.var_pop("y")).alias("vp"),
    )
    return stats.select(
        F.col("n_pairs").cast("bigint"),
        F.when(F.col("vp") != 0, F.try_divide(F.col("cov"), F.sqrt("vp"))).alias("pearson_correlation"),
    )


def drawdowns(points: DataFrame) -> DataFrame:
    """Every slump of each index, from its peak to its recovery.

    ``points`` has ``label, month (date), value``, one row per index and month.
    A month at or above all earlier ones is a peak; the lower months up to the
    next peak are its slump.  Output: ``label, peak_month, trough_month,
    recovery_month`` (dates; null while the slump lasts) and ``depth_pct``.
    """
    by_month = Window.partitionBy("label").orderBy("month")
    highest = F.max("value").over(by_month)
    is_peak = (F.col("value") == highest).cast("int")
    runs = points.where(F.col("value").isNotNull()).withColumn("_peak", is_peak)
    runs = runs.withColumn("_run", F.sum("_peak").over(by_month)).groupBy("label", "_run").agg(
        F.min("month").alias("peak_month"),
        F.min(F.struct("value", "month")).alias("_low"),
        (F.min("value") / F.max("value") * 100 - 100).alias("depth_pct"),
        F.count("*").alias("_months"),
    )
    return (
        runs.withColumn("recovery_month", F.lead("peak_month").over(Window.partitionBy("label").orderBy("_run")))
        .where(F.col("_months") > 1)
        .select("label", "peak_month", F.col("_low.month").alias("trough_month"), "recovery_month", "depth_pct")
    )
