"""Per-series Pearson correlation of paired changes, and what is built on it.

Pairs are ``series, x, y`` rows.  Correlation uses Spark's central-moment
aggregates (``covar_pop``, ``var_pop``), which merge partial results across
tasks and avoid the cancellation of raw power sums; the aggregation shuffles
one partial row per series and task.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.operators.ranking import competition_rank, row_positions

MIN_PAIRS = 12


def _keys(series_col: str | list[str] | tuple[str, ...]) -> list[str]:
    return [series_col] if isinstance(series_col, str) else list(series_col)


def pair_moments(pairs: DataFrame, series_col: str | list[str] = "ticker") -> DataFrame:
    """Count and raw sums per series: ``n, sum_x, sum_y, sum_xy, sum_xx, sum_yy``."""
    x, y = F.col("x"), F.col("y")
    return pairs.groupBy(*_keys(series_col)).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sum_x"),
        F.sum(y).alias("sum_y"),
        F.sum(x * y).alias("sum_xy"),
        F.sum(x * x).alias("sum_xx"),
        F.sum(y * y).alias("sum_yy"),
    )


def pearson_by_series(pairs: DataFrame, series_col: str | list[str] = "ticker") -> DataFrame:
    """``series, months_correlated, pearson_correlation, var_product`` per series with a pair.

    ``pearson_correlation`` = population covariance / sqrt(product of the
    population variances), null when that product is 0 (a flat side, or a
    single pair).  ``F.corr`` is not used: under ANSI mode it raises on a flat
    series instead of returning null.
    """
    stats = pairs.groupBy(*_keys(series_col)).agg(
        F.count(F.lit(1)).alias("months_correlated"),
        F.covar_pop("x", "y").alias("cov"),
        (F.var_pop("x") * F.var_pop("y")).alias("var_product"),
    )
    r = F.when(F.col("var_product") != 0, F.try_divide(F.col("cov"), F.sqrt("var_product")))
    return stats.select(
        *_keys(series_col),
        F.col("months_correlated").cast("bigint").alias("months_correlated"),
        r.alias("pearson_correlation"),
        "var_product",
    )


def filter_min_support(stats: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Series with at least ``min_pairs`` pairs (12 pairs take 13 months)."""
    return stats.where(F.col("months_correlated") >= min_pairs)


def filter_defined_correlation(stats: DataFrame) -> DataFrame:
    """Series whose correlation is defined (no flat side)."""
    return stats.where(F.col("pearson_correlation").isNotNull())


def filter_positive_variance(stats: DataFrame) -> DataFrame:
    """Series whose variance product is strictly positive."""
    return stats.where(F.col("var_product") > 0)


RESULT_COLUMNS = ("ticker", "months_correlated", "pearson_correlation")


def order_by_correlation(stats: DataFrame) -> DataFrame:
    """Highest r first, nulls last, then ticker: the SQL job's final order."""
    return stats.orderBy(F.col("pearson_correlation").desc_nulls_last(), F.col("ticker").asc())


def with_position(stats: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based place in :func:`order_by_correlation`'s order.

    Positions come from range partitions and per-partition offsets, so the
    table is never gathered into one task.
    """
    order = [F.col("pearson_correlation").desc_nulls_last(), F.col("ticker").asc()]
    return row_positions(stats, order, "position")


def top_correlated(stats: DataFrame, k: int = 10, min_pairs: int = 100) -> DataFrame:
    """The ``k`` highest correlations among series with at least ``min_pairs`` pairs.

    Ties break by ticker.  ``limit`` after ``orderBy`` plans as a top-k
    (``TakeOrderedAndProject``): each task keeps only its best ``k`` rows.
    """
    eligible = stats.where(F.col("pearson_correlation").isNotNull() & (F.col("months_correlated") >= min_pairs))
    top = eligible.orderBy(F.col("pearson_correlation").desc(), F.col("ticker").asc()).limit(k)
    w = Window.orderBy(F.col("pearson_correlation").desc(), F.col("ticker").asc())
    return top.select(*RESULT_COLUMNS, F.row_number().over(w).cast("int").alias("rank"))


def reconcile(a: DataFrame, b: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Cross-check two correlation results per ticker: coverage, values and ranks.

    ``rank_*`` is 1 + the number of rows of the same result with a strictly
    greater non-null r (null when absent or undefined).  ``status`` is
    ``only_a``/``only_b`` for one-sided coverage, ``match`` when both r are
    null or within ``tolerance``, else ``differ``.
    """

    def ranked(df: DataFrame, tag: str) -> DataFrame:
        r = competition_rank(df.select("ticker", "pearson_correlation"), "pearson_correlation", "ticker", "rank")
        return r.select(
            "ticker",
            F.col("pearson_correlation").alias(f"r_{tag}"),
            F.col("rank").alias(f"rank_{tag}"),
            F.lit(True).alias(f"in_{tag}"),
        )

    both = ranked(a, "a").join(ranked(b, "b"), "ticker", "full_outer")
    status = (
        F.when(F.col("in_b").isNull(), F.lit("only_a"))
        .when(F.col("in_a").isNull(), F.lit("only_b"))
        .when(F.col("r_a").isNull() & F.col("r_b").isNull(), F.lit("match"))
        .when(F.abs(F.col("r_a") - F.col("r_b")) <= tolerance, F.lit("match"))
        .otherwise(F.lit("differ"))
    )
    return both.select("ticker", "r_a", "r_b", "rank_a", "rank_b", status.alias("status"))


def summary(stats: DataFrame, min_pairs: int = 100, cut: float = 0.2) -> DataFrame:
    """One row: series count, best well-supported r and the share of weak correlations."""
    r = F.col("pearson_correlation")
    defined = r.isNotNull()
    return stats.agg(
        F.count(F.lit(1)).alias("n_series"),
        F.max(F.when(defined & (F.col("months_correlated") >= min_pairs), r)).alias("best_r"),
        F.try_divide(
            F.count(F.when(defined & (F.abs(r) < cut), F.lit(1))).cast("double"),
            F.count(F.when(defined, F.lit(1))).cast("double"),
        ).alias("weak_share"),
    )


def rolling_correlation(pairs: DataFrame, window_months: int = 60, min_pairs: int = 12) -> DataFrame:
    """Correlation of ``x`` and ``y`` per ticker over the calendar months up to each pair's month.

    ``pairs`` has ``ticker, month (date), x, y`` without nulls.  A window that
    would begin before the ticker's first pair, or that holds fewer than
    ``min_pairs`` pairs, gives no row.  r is null where x or y doesn't vary.
    Output: ``ticker, month (date), n_pairs, pearson_correlation``.
    """
    months = pairs.withColumn("_m", F.year("month") * 12 + F.month("month"))
    ticker = Window.partitionBy("ticker")
    span = ticker.orderBy("_m").rangeBetween(1 - window_months, 0)
    flat = [F.min(c).over(span) == F.max(c).over(span) for c in ("x", "y")]
    spread = F.sqrt(F.var_pop("x").over(span) * F.var_pop("y").over(span))
    return (
        months.select(
            "ticker",
            "month",
            (F.col("_m") - window_months + 1 >= F.min("_m").over(ticker)).alias("_full"),
            F.count("*").over(span).alias("n_pairs"),
            F.when(~flat[0] & ~flat[1], F.try_divide(F.covar_pop("x", "y").over(span), spread)).alias("pearson_correlation"),
        )
        .where(F.col("_full") & (F.col("n_pairs") >= min_pairs))
        .drop("_full")
    )


# Half the width of a 95% interval, in standard deviations of a normal variable.
NORMAL_95 = 1.959964
_RANKS_PER_BLOCK = 100_000


@F.pandas_udf(DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    """The probability that a standard normal variable lies further from 0 than ``z``."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)))


def significance(stats: DataFrame) -> DataFrame:
    """Interval, p-value and false discovery rate of each defined correlation.

    The interval and p-value use Fisher's transform of r, whose deviation is
    ``1 / sqrt(n - 3)``; n must be above 3.  The false discovery rate is
    Benjamini and Hochberg's, over all rows.  Adds ``ci_low, ci_high, p_value,
    q_value`` to :data:`RESULT_COLUMNS`.
    """
    r, z = F.col("pearson_correlation"), F.atanh("pearson_correlation")
    deviation = 1 / F.sqrt(F.col("months_correlated") - 3)
    exact = F.abs(r) >= 1
    tested = stats.where(r.isNotNull()).select(
        *RESULT_COLUMNS,
        F.when(exact, r).otherwise(F.tanh(z - NORMAL_95 * deviation)).alias("ci_low"),
        F.when(exact, r).otherwise(F.tanh(z + NORMAL_95 * deviation)).alias("ci_high"),
        F.when(exact, 0.0).otherwise(_two_sided_p(F.when(exact, 0.0).otherwise(z / deviation))).alias("p_value"),
    )
    return with_false_discovery_rate(tested)


def with_false_discovery_rate(tested: DataFrame) -> DataFrame:
    """Add ``q_value``: the least ``p_value * rows / rank`` of this row and all with a higher rank.

    Ranks are cut into blocks, so that no task holds all rows: a row looks
    through the rest of its own block and at the minima of the later ones.
    """
    ranked = row_positions(tested, [F.col("p_value").asc(), F.col("ticker").asc()], "_rank").select(
        "*", (F.col("p_value") / F.col("_rank")).alias("_rate"), F.floor(F.col("_rank") / _RANKS_PER_BLOCK).alias("_block")
    )
    later = Window.orderBy("_block").rowsBetween(1, Window.unboundedFollowing)
    blocks = ranked.groupBy("_block").agg(F.min("_rate").alias("_least"), F.count("*").alias("_size")).select(
        "_block", F.min("_least").over(later).alias("_later"), F.sum("_size").over(Window.partitionBy(F.lit(1))).alias("_rows")
    )
    rest = Window.partitionBy("_block").orderBy("_rank").rowsBetween(0, Window.unboundedFollowing)
    rate = F.least(F.min("_rate").over(rest), F.col("_later")) * F.col("_rows")
    return ranked.join(blocks, "_block").select(
        *tested.columns, F.greatest("p_value", F.least(rate, F.lit(1.0))).alias("q_value")
    )
