"""Month-over-month changes within each series.

Monthly tables hold at most one row per series and month, so a window
partitioned by series sees a few hundred rows per series however many daily
rows fed it; the hot series of the daily panel is no heavier here than any
other.  Missing months are never filled: a change always spans from the
previous *observed* month, however far back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import month_text
from tessera.functions.numbers import relative_change


def _keys(series_col: str | tuple[str, ...]) -> tuple[str, ...]:
    return (series_col,) if isinstance(series_col, str) else tuple(series_col)


def _by_series(series_col: str | tuple[str, ...] = "ticker"):
    return Window.partitionBy(*_keys(series_col)).orderBy("month")


def with_previous(monthly: DataFrame, value_cols: tuple[str, ...], series_col: str | tuple[str, ...] = "ticker") -> DataFrame:
    """Add ``prev_month`` and ``prev_<col>`` from the series' previous row, by month.

    All lags share one window, so Spark sorts each series once.
    """
    w = _by_series(series_col)
    return monthly.select(
        "*",
        F.lag("month").over(w).alias("prev_month"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in value_cols],
    )


def lag_previous(monthly_mean_rows: DataFrame) -> DataFrame:
    """Monthly means with the previous observed month and its mean.

    Input ``ticker, month (date), avg_price``; output ``ticker, month,
    monthly_avg_close, prev_month, prev_avg_close`` with text months.
    """
    lagged = with_previous(monthly_mean_rows, ("avg_price",))
    return lagged.select(
        "ticker",
        month_text("month").alias("month"),
        F.col("avg_price").alias("monthly_avg_close"),
        month_text("prev_month").alias("prev_month"),
        F.col("prev_avg_price").alias("prev_avg_close"),
    )


def join_benchmark_month(monthly: DataFrame, bench: DataFrame) -> DataFrame:
    """Monthly rows of months the benchmark covers, with the benchmark value as ``bench``.

    ``bench`` has one row per month (``month, value``), plus any key columns
    such as ``series_code`` to pair every panel row with several benchmark
    series at once.  Spark sends a small one to all tasks by its own size
    estimate, and the panel side is then not shuffled for this join.
    """
    b = bench.withColumnRenamed("value", "bench")
    return monthly.join(b, "month", "inner")


def paired_changes(joined: DataFrame, series_col: str | tuple[str, ...] = "ticker") -> DataFrame:
    """Fractional changes of the price and of the benchmark from the series' previous joined month.

    Input ``series, month, avg_price, bench``; output adds ``x`` and ``y``.
    Both are null in the series' first month or when their divisor is 0.
    """
    lagged = with_previous(joined, ("avg_price", "bench"), series_col)
    return lagged.select(
        *joined.columns,
        "prev_month",
        relative_change("avg_price", "prev_avg_price").alias("x"),
        relative_change("bench", "prev_bench").alias("y"),
    )


def complete_pairs(changes: DataFrame) -> DataFrame:
    """Rows where both changes are defined."""
    return changes.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def join_benchmark_endpoints(steps: DataFrame, bench: DataFrame) -> DataFrame:
    """Steps between observed months with the benchmark at both ends.

    ``steps`` has ``month`` and ``prev_month`` (dates); a step whose month or
    previous month lacks a benchmark value is dropped.
    """
    b = bench.select("month", "value")
    prev_b = b.select(F.col("month").alias("prev_month"), F.col("value").alias("prev_value"))
    return (
        steps.where(F.col("prev_month").isNotNull())
        .join(prev_b, "prev_month", "inner")
        .join(b, "month", "inner")
    )


def step_changes(monthly: DataFrame, bench: DataFrame, series_col: str | tuple[str, ...] = "ticker") -> DataFrame:
    """Changes between consecutive observed months, benchmark looked up at both ends.

    A step counts only when the benchmark has both months and neither previous
    value (price or benchmark) is 0, so a one-month benchmark hole removes both
    steps touching it.  Output: ``series, month, x, y``.
    """
    lagged = with_previous(monthly, ("avg_price",), series_col)
    ends = join_benchmark_endpoints(lagged, bench)
    valid = ends.where((F.col("prev_avg_price") != 0) & (F.col("prev_value") != 0))
    return valid.select(
        *_keys(series_col),
        "month",
        relative_change("avg_price", "prev_avg_price").alias("x"),
        relative_change("value", "prev_value").alias("y"),
    )


def lagged_step_changes(monthly: DataFrame, bench: DataFrame, max_lag: int) -> DataFrame:
    """Changes as in :func:`step_changes`, paired with the benchmark's changes up to ``max_lag`` months away.

    With lag ``k`` the benchmark is looked up ``k`` calendar months after both
    ends of the step (before them when negative).  The short benchmark table
    carries the lags, so the panel is neither shifted nor read again.
    Output: ``ticker, lag_months, month, x, y``.
    """
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))
    shifted = bench.select("month", "value", lags.alias("lag_months")).select(
        "lag_months", F.add_months("month", -F.col("lag_months")).alias("month"), "value"
    )
    before = shifted.where(F.col("value") != 0).select(
        "lag_months", F.col("month").alias("prev_month"), F.col("value").alias("prev_value")
    )
    steps = with_previous(monthly, ("avg_price",)).where(F.col("prev_avg_price") != 0)
    return steps.join(before, "prev_month").join(shifted, ["lag_months", "month"]).select(
        "ticker",
        "lag_months",
        "month",
        relative_change("avg_price", "prev_avg_price").alias("x"),
        relative_change("value", "prev_value").alias("y"),
    )


def percent_returns(month_end: DataFrame, series_col: str = "series") -> DataFrame:
    """Percent return of each month-end price from the series' previous priced month.

    Input ``series, month (date), price``; each series' first month gives no
    row.  Output ``series, month, return_pct``.
    """
    w = _by_series(series_col)
    prev = F.lag("price").over(w)
    return (
        month_end.select(series_col, "month", (F.try_divide(F.col("price") - prev, prev) * 100).alias("return_pct"),
                         prev.isNotNull().alias("_has_prev"))
        .where("_has_prev")
        .drop("_has_prev")
    )
