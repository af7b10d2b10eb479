"""Jobs over the consolidated daily price table: cleaning views and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import prices as px
from tessera.plans import sql_fragments as sq
from tessera.sources import tables
from tessera.sources.workspace import work_dir


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usable close per ticker and calendar month."""
    return px.monthly_mean(tables.daily_prices(spark, data_dir))


def monthly_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly traded volume and share of days without trade per ticker."""
    return px.monthly_volume_profile(tables.daily_prices(spark, data_dir))


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated price row with its month as text and as the month's first day."""
    return px.month_key(tables.daily_prices(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``stock_id, date, price`` (adjusted close) of every row."""
    return px.project_columns(tables.daily_prices(spark, data_dir))


def filter_valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a date and a finite adjusted close above 0."""
    return px.filter_valid_prices(px.project_columns(tables.daily_prices(spark, data_dir)))


def dedupe_daily_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table without exact repeated rows and return it read back."""
    path = out_dir or work_dir(spark, "daily_prices_deduped")
    px.dedupe_rows(tables.daily_prices(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def price_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker counts of repeats, missing and invalid closes, conflicts and the date range."""
    return px.quality_profile(tables.daily_prices(spark, data_dir))


def history_profile(spark: SparkSession, data_dir: str, short_months: int = 50) -> DataFrame:
    """Months of usable history per ticker, flagging short histories."""
    return px.history_profile(tables.daily_prices(spark, data_dir), short_months)


def approx_panel_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: approximate distinct tickers and exact usable rows."""
    return px.panel_breadth(tables.daily_prices(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

MONTHLY_MEAN_CLOSE_SQL = f"""WITH {sq.MONTHLY_CTE}
SELECT ticker, {sq.month_text('month')} AS month, m AS monthly_avg_close FROM monthly"""

MONTH_KEYS_SQL = """SELECT ticker, trade_date, strftime(trade_date, '%Y-%m') AS month,
       CAST(date_trunc('month', trade_date) AS DATE) AS month_start
FROM daily_prices WHERE trade_date IS NOT NULL"""

PROJECTED_COLUMNS_SQL = """SELECT ticker AS stock_id, CAST(trade_date AS DATE) AS date, adj_close AS price
FROM daily_prices"""

VALID_PRICES_SQL = """SELECT ticker AS stock_id, CAST(trade_date AS DATE) AS date, adj_close AS price
FROM daily_prices WHERE trade_date IS NOT NULL AND isfinite(adj_close) AND adj_close > 0"""

DISTINCT_PRICE_ROWS_SQL = """SELECT DISTINCT ticker, trade_date, adj_close, close, high, low, open, volume
FROM daily_prices"""

QUALITY_PROFILE_SQL = """WITH rows AS (
  SELECT ticker, trade_date, adj_close, close, high, low, open, volume, count(*) AS copies
  FROM daily_prices GROUP BY ALL),
per_ticker AS (
  SELECT ticker, sum(copies) AS n_rows, sum(copies - 1) AS n_repeats,
         sum(copies) FILTER (WHERE trade_date IS NULL) AS n_null_date,
         sum(copies) FILTER (WHERE close IS NULL) AS n_null_close,
         sum(copies) FILTER (WHERE isnan(close) OR isinf(close)) AS n_bad_close,
         sum(copies) FILTER (WHERE close = 0) AS n_zero_close,
         sum(copies) FILTER (WHERE isfinite(close) AND close < 0) AS n_negative_close,
         min(CAST(trade_date AS DATE)) AS first_day, max(CAST(trade_date AS DATE)) AS last_day
  FROM rows GROUP BY ticker),
conflicts AS (
  SELECT ticker, count(*) AS n_conflict_days FROM (
    SELECT ticker, CAST(trade_date AS DATE) AS day FROM daily_prices
    WHERE trade_date IS NOT NULL AND close IS NOT NULL
    GROUP BY 1, 2 HAVING count(DISTINCT close) >= 2) GROUP BY ticker)
SELECT p.ticker, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_repeats AS BIGINT) AS n_repeats,
       CAST(coalesce(n_null_date, 0) AS BIGINT) AS n_null_date,
       CAST(coalesce(n_null_close, 0) AS BIGINT) AS n_null_close,
       CAST(coalesce(n_bad_close, 0) AS BIGINT) AS n_bad_close,
       CAST(coalesce(n_zero_close, 0) AS BIGINT) AS n_zero_close,
       CAST(coalesce(n_negative_close, 0) AS BIGINT) AS n_negative_close,
       CAST(coalesce(n_conflict_days, 0) AS BIGINT) AS n_conflict_days, first_day, last_day
FROM per_ticker p LEFT JOIN conflicts c USING (ticker)"""

HISTORY_MONTHS_SQL = """SELECT ticker, count(DISTINCT date_trunc('month', trade_date)) AS n_months,
       count(DISTINCT date_trunc('month', trade_date)) < 50 AS is_short
FROM daily_prices WHERE trade_date IS NOT NULL AND isfinite(close) GROUP BY ticker"""
