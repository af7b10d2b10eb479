"""Operators on the consolidated daily price table.

Input columns: ``ticker, trade_date (timestamp_ntz), adj_close, close, high,
low, open, volume``.  Resampling to months is an aggregation: Spark combines
rows map-side before the shuffle, so a ticker with many intraday snapshots
reaches the reducers as one partial row per month and task.  The month-end price
keeps a struct per group, for which Spark sorts the rows within each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import day_of, month_start, month_text
from tessera.functions.numbers import is_finite, plain_mean

PRICE_TABLE_COLUMNS = ("ticker", "trade_date", "adj_close", "close", "high", "low", "open", "volume")


def usable_closes(prices: DataFrame, price_col: str = "close") -> DataFrame:
    """``(ticker, month, price)`` rows with a date and a finite price.

    Zero and negative prices count; NaN and infinities are missing values.
    ``month`` is the first day of the calendar month of ``trade_date``.
    """
    return prices.where(F.col("trade_date").isNotNull() & is_finite(price_col)).select(
        "ticker",
        month_start("trade_date").alias("month"),
        F.col(price_col).alias("price"),
    )


def monthly_mean_by_start(prices: DataFrame, price_col: str = "close") -> DataFrame:
    """Mean usable price per ticker and month, keyed by the month's first day.

    Every row counts, repeats and intraday snapshots included.  Output:
    ``ticker, month (date), avg_price``.
    """
    return (
        usable_closes(prices, price_col)
        .groupBy("ticker", "month")
        .agg(plain_mean("price").alias("avg_price"))
    )


def monthly_mean(prices: DataFrame) -> DataFrame:
    """Plain mean close per ticker and calendar month: ``ticker, month, monthly_avg_close``."""
    return monthly_mean_by_start(prices).select(
        "ticker", month_text("month").alias("month"), F.col("avg_price").alias("monthly_avg_close")
    )


def month_key(prices: DataFrame) -> DataFrame:
    """Each dated row with its month as ``yyyy-MM`` text and as the month's first day."""
    return prices.where(F.col("trade_date").isNotNull()).select(
        "ticker",
        "trade_date",
        month_text("trade_date").alias("month"),
        month_start("trade_date").alias("month_start"),
    )


def project_columns(prices: DataFrame) -> DataFrame:
    """The columns the index workload uses: ``stock_id, date, price`` (adjusted close)."""
    return prices.select(
        F.col("ticker").alias("stock_id"),
        day_of("trade_date").alias("date"),
        F.col("adj_close").alias("price"),
    )


def filter_valid_prices(projected: DataFrame) -> DataFrame:
    """Keep rows with a date and a finite price above 0."""
    return projected.where(F.col("date").isNotNull() & is_finite("price") & (F.col("price") > 0))


def month_end_by_start(
    projected: DataFrame, series_col: str = "stock_id", date_col: str = "date", price_col: str = "price"
) -> DataFrame:
    """Last trading day's price per series and month, from valid ``(series, date, price)`` rows.

    Several rows on the last day (intraday snapshots, repeats, corrections)
    resolve to the highest price.  One aggregate keeps the largest
    ``(day, price)`` pair per series and month: structs compare field by
    field, so that is the latest day and, on it, the highest price.  The
    aggregate combines map-side, so roughly one partial row per series, month
    and task is shuffled, however many daily or intraday rows a series has.
    Output: ``series, month (date), price``.
    """
    last = F.max(F.struct(F.col(date_col).alias("day"), F.col(price_col).alias("price")))
    return projected.groupBy(F.col(series_col).alias("series"), month_start(date_col).alias("month")).agg(
        last.alias("_last")
    ).select("series", "month", F.col("_last.price").alias("price"))


def month_end_price(prices: DataFrame) -> DataFrame:
    """Month-end adjusted close per ticker: ``ticker, month, price``."""
    valid = filter_valid_prices(project_columns(prices))
    return month_end_by_start(valid).select(
        F.col("series").alias("ticker"), month_text("month").alias("month"), "price"
    )


def dedupe_rows(prices: DataFrame) -> DataFrame:
    """Collapse rows equal in every column; null equals null and NaN equals NaN.

    Rows that differ in any column (same-day corrections, intraday snapshots)
    all stay.  Hashing on every column spreads a hot ticker over all tasks.
    """
    return prices.select(*PRICE_TABLE_COLUMNS).distinct()


def history_profile(prices: DataFrame, short_months: int = 50) -> DataFrame:
    """Months of usable close history per ticker, flagging histories under ``short_months``."""
    months = usable_closes(prices).select("ticker", "month").distinct()
    return (
        months.groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("n_months"))
        .select("ticker", "n_months", (F.col("n_months") < short_months).alias("is_short"))
    )


def quality_profile(prices: DataFrame) -> DataFrame:
    """Per-ticker data-quality counts of the consolidated table.

    Row counts, invalid closes and the date range are plain per-ticker sums
    and extremes, combined map-side.  A conflicting day is a ticker-day whose
    smallest and largest non-null close differ (two or more distinct closes;
    NaN equals NaN in Spark), again a combining aggregate.  Only the repeat
    count needs distinct rows, the one aggregate that shuffles every row,
    hashed on all columns so the hot ticker spreads over all tasks.
    """
    close = F.col("close")
    day = day_of("trade_date")

    def count_if(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))

    per_ticker = prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("trade_date").isNull()).alias("n_null_date"),
        count_if(close.isNull()).alias("n_null_close"),
        count_if(F.isnan(close) | (F.abs(close) == float("inf"))).alias("n_bad_close"),
        count_if(close == 0).alias("n_zero_close"),
        count_if((close < 0) & (F.abs(close) < float("inf"))).alias("n_negative_close"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    distinct_rows = dedupe_rows(prices).groupBy("ticker").agg(F.count(F.lit(1)).alias("n_distinct"))
    conflicts = (
        prices.where(F.col("trade_date").isNotNull() & close.isNotNull())
        .groupBy("ticker", day.alias("day"))
        .agg(F.min("close").alias("lo"), F.max("close").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("n_conflict_days"))
    )
    return per_ticker.join(distinct_rows, "ticker").join(conflicts, "ticker", "left").select(
        "ticker",
        F.col("n_rows").cast("bigint"),
        (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_repeats"),
        F.col("n_null_date").cast("bigint"),
        F.col("n_null_close").cast("bigint"),
        F.col("n_bad_close").cast("bigint"),
        F.col("n_zero_close").cast("bigint"),
        F.col("n_negative_close").cast("bigint"),
        F.coalesce(F.col("n_conflict_days"), F.lit(0)).cast("bigint").alias("n_conflict_days"),
        "first_day",
        "last_day",
    )


def panel_breadth(prices: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per month: approximate distinct tickers with a usable close, exact usable rows.

    Distinct tickers come from mergeable HyperLogLog sketches (``lg_config_k``
    14 gives a standard error under 1%); small counts are held exactly in the
    sketch's list mode.
    """
    usable = usable_closes(prices)
    return usable.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ticker", lg_config_k)).alias("n_tickers"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(month_text("month").alias("month"), "n_tickers", "n_rows")


def monthly_volume_profile(prices: DataFrame) -> DataFrame:
    """Traded volume per ticker and month, and the share of days without trade.

    Rows of one ticker with the same time are repeats or corrections of one
    record and count once, with the highest volume.  A day whose volumes are
    all null is missing and not a day without trade.
    """
    records = (
        prices.where("trade_date is not null and volume is not null")
        .groupBy("ticker", "trade_date")
        .agg(F.max("volume").alias("volume"))
    )
    days = records.groupBy("ticker", day_of("trade_date").alias("day")).agg(F.sum("volume").alias("volume"))
    return days.groupBy("ticker", month_text("day").alias("month")).agg(
        F.sum("volume").alias("total_volume"),
        F.count("*").alias("n_days"),
        (F.count_if(F.col("volume") == 0) / F.count("*")).alias("zero_volume_share"),
    )
