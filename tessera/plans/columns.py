"""Jobs that apply the column functions to the tables: dates, text fields, ratios, math and formatting.

Each job is a projection or a small aggregate over a whole table, built from
the same expressions the larger jobs use, so the functions can be inspected on
real data in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import leading_date, month_from_text, month_text
from tessera.functions.numbers import fixed6, relative_change
from tessera.functions.text import field, split_fields, strip_ws, trimmed_fields
from tessera.operators import benchmark as bm
from tessera.operators import changes as ch
from tessera.operators.prices import monthly_mean_by_start
from tessera.plans import sql_fragments as sq
from tessera.plans.correlation import correlation_join_first
from tessera.plans.index import panel_returns
from tessera.sources import tables


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field 0 of every landing line after the header, as text, as a day and as a month.

    ``day`` is the date the text starts with (``YYYY-MM-DD``), ``month_start``
    the first 7 characters read as ``yyyy-MM``; both are null when invalid.
    """
    lines = tables.price_lines(spark, data_dir).where(F.col("line_no") > 1)
    raw = lines.select("file_path", "line_no", strip_ws(field(split_fields("line"), 0)).alias("date_text"))
    return raw.select(
        "file_path",
        "line_no",
        "date_text",
        leading_date("date_text").alias("day"),
        month_from_text(F.substring("date_text", 1, 7)).alias("month_start"),
    )


def text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of every landing line: field count, first and last trimmed field, blank, header and line-end flags."""
    lines = tables.price_lines(spark, data_dir)
    split = lines.select(
        "file_path",
        "line_no",
        F.col("line").endswith("\r").alias("has_carriage_return"),
        trimmed_fields(strip_ws("line")).alias("_fields"),
    )
    first = field(F.col("_fields"), 0)
    return split.select(
        "file_path",
        "line_no",
        F.size("_fields").alias("n_fields"),
        first.alias("first_field"),
        F.element_at("_fields", -1).alias("last_field"),
        ((F.size("_fields") == 1) & (first == "")).alias("is_blank"),
        F.lower(first).isin("date", "observation_date").alias("is_header"),
        "has_carriage_return",
    )


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each ticker's mean close from its previous observed month; null after a zero mean."""
    lagged = ch.with_previous(monthly_mean_by_start(tables.daily_prices(spark, data_dir)), ("avg_price",))
    return lagged.where(F.col("prev_month").isNotNull()).select(
        "ticker",
        month_text("month").alias("month"),
        month_text("prev_month").alias("prev_month"),
        relative_change("avg_price", "prev_avg_price").alias("change"),
    )


def math_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker statistics of monthly percent returns: mean, volatility, geometric mean and RMS.

    ``volatility = sqrt(population variance)``, ``geometric_mean_return =
    (exp(mean(ln(1 + r/100))) - 1) x 100`` and ``rms_return = sqrt(mean(r^2))``;
    month-end prices are positive, so every ``1 + r/100`` has a logarithm.
    """
    r = F.col("return_pct")
    returns = panel_returns(tables.daily_prices(spark, data_dir))
    stats = returns.groupBy(F.col("series").alias("ticker")).agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.avg(r).alias("mean_return"),
        F.var_pop(r).alias("_var"),
        F.avg(F.ln(F.lit(1.0) + r / F.lit(100.0))).alias("_mean_log"),
        F.avg(F.pow(r, F.lit(2.0))).alias("_mean_square"),
    )
    return stats.select(
        "ticker",
        "n_returns",
        "mean_return",
        F.sqrt("_var").alias("volatility"),
        ((F.exp("_mean_log") - F.lit(1.0)) * F.lit(100.0)).alias("geometric_mean_return"),
        F.sqrt("_mean_square").alias("rms_return"),
    )


def format_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join-first correlations with r as fixed-point text, six decimals, half away from zero."""
    corr = correlation_join_first(spark, data_dir)
    return corr.select("ticker", "months_correlated", fixed6("pearson_correlation").alias("r_text"))


def join_indices(spark: SparkSession, data_dir: str, left: str = bm.DEFAULT_CODE, right: str = bm.ADJUSTED_CODE,
                 base_month: str = bm.BASE_MONTH) -> DataFrame:
    """Two benchmark series, each rebased to ``base_month`` = 100, side by side for the months both have."""
    index = tables.home_price_index(spark, data_dir)
    a = bm.rebase_monthly(bm.series_months(index, left), base_month).select("month", F.col("rebased").alias("left_index"))
    b = bm.rebase_monthly(bm.series_months(index, right), base_month).select("month", F.col("rebased").alias("right_index"))
    return a.join(b, "month", "inner").orderBy("month").select(month_text("month").alias("month"), "left_index", "right_index")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean closes in ticker, then month order, as the single-reducer job lists them."""
    monthly = monthly_mean_by_start(tables.daily_prices(spark, data_dir))
    return monthly.orderBy("ticker", "month").select(
        "ticker", month_text("month").alias("month"), F.col("avg_price").alias("monthly_avg_close")
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

DATE_FIELDS_SQL = f"""WITH l AS (
  SELECT file_path, line_no, {sq.strip(sq.fields('line') + '[1]')} AS date_text FROM price_lines WHERE line_no > 1)
SELECT file_path, line_no, date_text, {sq.leading_date('date_text')} AS day,
       CASE WHEN regexp_full_match(substr(date_text, 1, 7), '[0-9]{{4}}-[0-9]{{2}}')
            THEN CAST(try_strptime(substr(date_text, 1, 7) || '-01', '%Y-%m-%d') AS DATE) END AS month_start
FROM l"""

LINE_SHAPES_SQL = f"""WITH l AS (
  SELECT file_path, line_no, ends_with(line, chr(13)) AS has_carriage_return,
         {sq.trimmed_fields(sq.strip('line'))} AS fs
  FROM price_lines)
SELECT file_path, line_no, len(fs) AS n_fields, fs[1] AS first_field, fs[-1] AS last_field,
       len(fs) = 1 AND fs[1] = '' AS is_blank, lower(fs[1]) IN ('date', 'observation_date') AS is_header,
       has_carriage_return
FROM l"""

MONTHLY_CHANGES_SQL = f"""WITH {sq.MONTHLY_CTE},
l AS (SELECT ticker, month, m, lag(month) OVER w AS pm, lag(m) OVER w AS mp
      FROM monthly WINDOW w AS (PARTITION BY ticker ORDER BY month))
SELECT ticker, {sq.month_text('month')} AS month, {sq.month_text('pm')} AS prev_month,
       (m - mp) / NULLIF(mp, 0) AS change
FROM l WHERE pm IS NOT NULL"""

RETURN_STATISTICS_SQL = f"""WITH {sq.RETURNS_CTES}
SELECT series AS ticker, count(*) AS n_returns, avg(return_pct) AS mean_return,
       sqrt(var_pop(return_pct)) AS volatility,
       (exp(avg(ln(1 + return_pct / 100))) - 1) * 100 AS geometric_mean_return,
       sqrt(avg(pow(return_pct, 2))) AS rms_return
FROM returns GROUP BY series"""

FIXED_POINT_CORRELATIONS_SQL = f"""WITH {sq.JOIN_FIRST_CTES}
SELECT ticker, months_correlated, printf('%.6f', round(pearson_correlation, 6)) AS r_text FROM join_first"""

TWO_BENCHMARKS_REBASED_SQL = f"""WITH {sq.bench_months(None, 'b')},
r AS (SELECT b.series_code, b.month, b.value / base.value * 100 AS idx
      FROM b JOIN (SELECT series_code, value FROM b WHERE month = DATE '2000-01-01') base USING (series_code))
SELECT strftime(l.month, '%Y-%m') AS month, l.idx AS left_index, s.idx AS right_index
FROM r l JOIN r s ON l.month = s.month AND l.series_code = 'RHPI_NSA' AND s.series_code = 'RHPI_SA'
ORDER BY month"""

ORDERED_MONTHLY_MEANS_SQL = f"""WITH {sq.MONTHLY_CTE}
SELECT ticker, {sq.month_text('month')} AS month, m AS monthly_avg_close FROM monthly ORDER BY ticker, month"""
