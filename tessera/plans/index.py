"""Equal-weight market index from month-end returns, compared with a home-price series.

Steps: valid adjusted closes -> month-end price per series -> percent return
from the previous priced month -> one pooled interquartile trim -> mean per
month -> compounded growth rebased to a base month -> alignment with the
rebased benchmark.

Plan shape at scale: the month-end price is one aggregate that combines
map-side; returns need one shuffle by series for the window; the quartile
fences are a one-row broadcast computed by a distributed exact selection
(:mod:`tessera.operators.quantiles`); from the cross-sectional mean on, tables
hold one row per month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import month_text
from tessera.functions.numbers import is_finite
from tessera.operators import benchmark as bm
from tessera.operators import changes as ch
from tessera.operators import indices as ix
from tessera.operators import prices as px
from tessera.operators import quantiles as qt
from tessera.plans import sql_fragments as sq
from tessera.sources import price_files as pf
from tessera.sources import sinks
from tessera.sources import tables
from tessera.sources.lines import lines_except_file
from tessera.sources.workspace import checkpoint_root, work_dir

BASE_MONTH = bm.BASE_MONTH
COMPARISON_CODE = bm.ADJUSTED_CODE
BENCHMARK_FILE = "RHPI_NSA.csv"

RETURNS_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("monthly_return_pct", T.DoubleType())]
)
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("avg_return", T.DoubleType()),
        T.StructField("stock_index", T.DoubleType()),
    ]
)
COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("stock_index", T.DoubleType()),
        T.StructField("housing_index", T.DoubleType()),
    ]
)


# --------------------------------------------------------------------------
# DataFrame-level compositions
# --------------------------------------------------------------------------


def series_returns(valid: DataFrame) -> DataFrame:
    """Percent returns from valid ``stock_id, date, price`` rows: ``series, month (date), return_pct``."""
    return ch.percent_returns(px.month_end_by_start(valid))


def panel_returns(prices: DataFrame) -> DataFrame:
    """Untrimmed monthly percent returns of the daily price table."""
    return series_returns(px.filter_valid_prices(px.project_columns(prices)))


def trimmed(returns: DataFrame, exact: bool = True) -> DataFrame:
    """Returns within the pooled 1.5 x IQR fences (exact or approximate quartiles)."""
    return qt.trim_outside_fences(returns, "return_pct", qt.IQR_FACTOR, exact)


def index_from_returns(returns: DataFrame, base_month: str = BASE_MONTH) -> DataFrame:
    """Equal-weight index of trimmed returns: ``month (date), avg_return, multiplier, cum_growth, stock_index``."""
    return ix.equal_weight_index(returns, base_month)


def benchmark_rebased(index_table: DataFrame, code: str = COMPARISON_CODE, base_month: str = BASE_MONTH) -> DataFrame:
    """One benchmark series, one value per month, rebased: ``month (date), value, rebased``."""
    return bm.rebase_monthly(bm.series_months(index_table, code), base_month)


def compare(index: DataFrame, bench_rebased: DataFrame) -> DataFrame:
    """Months present in both: ``month (date), stock_index, housing_index``."""
    return ix.join_indices(index, bench_rebased)


def _returns_rows(returns: DataFrame) -> DataFrame:
    return returns.select(month_text("month").alias("month"), F.col("return_pct").alias("monthly_return_pct"))


def _index_rows(index: DataFrame) -> DataFrame:
    return index.orderBy("month").select(month_text("month").alias("month"), "avg_return", "stock_index")


def _comparison_rows(comparison: DataFrame) -> DataFrame:
    return comparison.orderBy("month").select(month_text("month").alias("month"), "stock_index", "housing_index")


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType,
                    single_file: bool = True) -> DataFrame:
    """Write ``rows`` as CSV with a header (one file by default) and return it read back with ``schema``."""
    sinks.write_csv(rows, path, single_file=single_file)
    return spark.read.schema(schema).option("header", True).csv(path)


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------


def _returns_distribution(spark: SparkSession, data_dir: str, out_dir: str | None, exact: bool, name: str,
                          single_file: bool) -> DataFrame:
    returns = trimmed(panel_returns(tables.daily_prices(spark, data_dir)), exact)
    rows = _returns_rows(returns).orderBy("month")
    written = _write_and_read(spark, rows, out_dir or work_dir(spark, name), RETURNS_SCHEMA, single_file)
    # Spark reads several files by size, not by name.
    return written if single_file else written.orderBy("month")


def returns_distribution(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         single_file: bool = True) -> DataFrame:
    """Outlier-trimmed monthly returns of all tickers (exact quartiles), written as CSV ordered by month.

    One file by default; on very large panels pass ``single_file=False`` so
    the ordered rows are written by every task instead of funnelled through one.
    """
    return _returns_distribution(spark, data_dir, out_dir, True, "returns_distribution", single_file)


def approx_returns_distribution(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                single_file: bool = True) -> DataFrame:
    """As :func:`returns_distribution` with sketch-based quartiles (1% rank error)."""
    return _returns_distribution(spark, data_dir, out_dir, False, "approx_returns_distribution", single_file)


def _trimmed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimmed(panel_returns(tables.daily_prices(spark, data_dir)))


def equal_weight_index(spark: SparkSession, data_dir: str, base_month: str = BASE_MONTH,
                       out_dir: str | None = None) -> DataFrame:
    """Compounded equal-weight index rebased to ``base_month`` = 100, written as one CSV.

    Fails, writing nothing, when the base month is absent.
    """
    index = index_from_returns(_trimmed_panel(spark, data_dir), base_month)
    return _write_and_read(spark, _index_rows(index), out_dir or work_dir(spark, "equal_weight_index"), INDEX_SCHEMA)


def index_comparison(spark: SparkSession, data_dir: str, base_month: str = BASE_MONTH,
                     code: str = COMPARISON_CODE, out_dir: str | None = None,
                     report: Callable[[str], None] = print) -> DataFrame:
    """The market index next to the rebased benchmark, month by month, written as one CSV.

    ``report`` is told the number of months compared, which is counted during the write.
    """
    index = index_from_returns(_trimmed_panel(spark, data_dir), base_month)
    bench = benchmark_rebased(tables.home_price_index(spark, data_dir), code, base_month)
    written = Observation()
    rows = _comparison_rows(compare(index, bench)).observe(written, F.count(F.lit(1)).alias("months"))
    result = _write_and_read(spark, rows, out_dir or work_dir(spark, "index_comparison"), COMPARISON_SCHEMA)
    report(f"months compared: {written.get['months']}")
    return result


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart data: one dated, labelled point per index and month."""
    index = index_from_returns(_trimmed_panel(spark, data_dir))
    bench = benchmark_rebased(tables.home_price_index(spark, data_dir))
    return ix.comparison_series(compare(index, bench))


def index_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slumps of the market index and of the home-price index, from peak to recovery."""
    index = index_from_returns(_trimmed_panel(spark, data_dir))
    both = compare(index, benchmark_rebased(tables.home_price_index(spark, data_dir)))
    slumps = ix.drawdowns(both.unpivot("month", ["stock_index", "housing_index"], "label", "value"))
    return slumps.select(
        "label", *[month_text(c).alias(c) for c in ("peak_month", "trough_month", "recovery_month")], "depth_pct"
    )


def index_benchmark_correlation(spark: SparkSession, data_dir: str, code: str = COMPARISON_CODE) -> DataFrame:
    """Correlation of the index's monthly changes with the benchmark's, over shared months."""
    index = index_from_returns(_trimmed_panel(spark, data_dir))
    bench = bm.series_months(tables.home_price_index(spark, data_dir), code)
    aligned = index.select("month", "stock_index").join(
        bench.select("month", F.col("value").alias("housing_index")), "month", "inner"
    )
    return ix.index_change_correlation(aligned)


def index_from_price_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           base_month: str = BASE_MONTH, code: str = COMPARISON_CODE,
                           benchmark_file: str = BENCHMARK_FILE) -> DataFrame:
    """The whole index job from raw landing files, writing returns, index and comparison.

    Every file except the benchmark file is its own series (a re-delivered
    ticker is a second series).  Columns are found by header name; a line is
    a point when its Date starts with a valid date and its Adj Close is a
    finite number above 0.
    """
    lines = lines_except_file(tables.price_lines(spark, data_dir), benchmark_file)
    parsed = pf.parse_price_files(lines)
    valid = parsed.select(
        F.col("file_path").alias("stock_id"), F.to_date("trade_date").alias("date"), F.col("adj_close").alias("price")
    ).where(is_finite("price") & (F.col("price") > 0))
    returns = trimmed(series_returns(valid))
    root = out_dir or work_dir(spark, "index_from_price_files")
    bench = benchmark_rebased(tables.home_price_index(spark, data_dir), code, base_month)
    # Both base months are checked before anything is written.
    checkpoint_root(spark)
    index = index_from_returns(returns, base_month).checkpoint()
    bench.count()
    sinks.write_csv(_returns_rows(returns).orderBy("month"), f"{root}/returns", single_file=True)
    index_rows = _write_and_read(spark, _index_rows(index), f"{root}/index", INDEX_SCHEMA)
    index_back = index_rows.select(
        F.to_date("month", "yyyy-MM").alias("month"), "stock_index"
    )
    return _write_and_read(spark, _comparison_rows(compare(index_back, bench)), f"{root}/comparison", COMPARISON_SCHEMA)


# ---- building blocks exposed as jobs -------------------------------------


def month_end_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end adjusted close per ticker and month."""
    return px.month_end_price(tables.daily_prices(spark, data_dir))


def _ticker_returns(returns: DataFrame) -> DataFrame:
    return returns.select(F.col("series").alias("ticker"), month_text("month").alias("month"), "return_pct")


def monthly_return_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly percent return per ticker, each ticker's first month dropped."""
    return _ticker_returns(panel_returns(tables.daily_prices(spark, data_dir)))


def filter_iqr_outliers(spark: SparkSession, data_dir: str, k: float = qt.IQR_FACTOR) -> DataFrame:
    """Monthly returns within the pooled exact ``k`` x IQR fences."""
    returns = panel_returns(tables.daily_prices(spark, data_dir))
    return _ticker_returns(qt.trim_outside_fences(returns, "return_pct", k, exact=True))


def return_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact pooled quartiles and IQR of all untrimmed monthly returns."""
    return qt.quartiles(panel_returns(tables.daily_prices(spark, data_dir)), "return_pct", exact=True)


def approx_return_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based pooled quartiles (1% rank error) of all untrimmed monthly returns."""
    return qt.quartiles(panel_returns(tables.daily_prices(spark, data_dir)), "return_pct", exact=False)


def cross_section_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight mean of untrimmed returns per month, with the number of tickers."""
    means = ix.cross_section_mean(panel_returns(tables.daily_prices(spark, data_dir)))
    return means.select(month_text("month").alias("month"), "avg_return", F.col("n_series").cast("bigint"))


def cumulative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running growth factor of the trimmed equal-weight mean returns."""
    growth = ix.cumulative_growth(ix.cross_section_mean(_trimmed_panel(spark, data_dir)))
    return growth.select(month_text("month").alias("month"), "avg_return", "multiplier", "cum_growth")


def lookup_base_value(spark: SparkSession, data_dir: str, code: str = COMPARISON_CODE,
                      base_month: str = BASE_MONTH) -> DataFrame:
    """The benchmark value at the base month; fails when it is missing or 0."""
    return bm.lookup_base_value(tables.home_price_index(spark, data_dir), code, base_month)


def rebase_index(spark: SparkSession, data_dir: str, base_month: str = BASE_MONTH) -> DataFrame:
    """Every benchmark series rebased so its base month is 100."""
    return bm.rebase_index(tables.home_price_index(spark, data_dir), base_month)


def benchmark_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark series reduced to one value per month."""
    return bm.benchmark_per_month(tables.home_price_index(spark, data_dir))


def benchmark_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, all-null and multiple-row months of every benchmark series."""
    return bm.gap_check(tables.home_price_index(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

TRIMMED_RETURNS_SQL = f"""WITH {sq.TRIMMED_CTES}
SELECT {sq.month_text('month')} AS month, return_pct AS monthly_return_pct FROM trimmed ORDER BY month"""

EQUAL_WEIGHT_INDEX_SQL = f"""WITH {sq.INDEX_CTES}
SELECT {sq.month_text('month')} AS month, avg_return, stock_index FROM idx ORDER BY month"""

INDEX_VS_BENCHMARK_SQL = f"""WITH {sq.COMPARISON_CTES}
SELECT {sq.month_text('month')} AS month, stock_index, housing_index FROM comparison ORDER BY month"""

COMPARISON_POINTS_SQL = f"""WITH {sq.COMPARISON_CTES}
SELECT month AS date, 'stock_index' AS label, stock_index AS value FROM comparison
UNION ALL
SELECT month AS date, 'housing_index' AS label, housing_index AS value FROM comparison
ORDER BY date, label"""

INDEX_CHANGE_CORRELATION_SQL = f"""WITH {sq.INDEX_CTES},
aligned AS (SELECT i.month, i.stock_index AS s, sa.value AS h FROM idx i JOIN sa USING (month)),
ch AS (SELECT s / lag(s) OVER w - 1 AS x, h / lag(h) OVER w - 1 AS y FROM aligned WINDOW w AS (ORDER BY month)),
pairs AS (SELECT * FROM ch WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT count(*) AS n_pairs,
       CASE WHEN var_pop(x) * var_pop(y) <> 0 THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END
         AS pearson_correlation
FROM pairs"""

MONTH_END_PRICE_SQL = f"""WITH {sq.RETURNS_CTES}
SELECT series AS ticker, {sq.month_text('month')} AS month, price FROM month_end"""

MONTHLY_RETURNS_SQL = f"""WITH {sq.RETURNS_CTES}
SELECT series AS ticker, {sq.month_text('month')} AS month, return_pct FROM returns"""

IQR_TRIMMED_RETURNS_SQL = f"""WITH {sq.TRIMMED_CTES}
SELECT series AS ticker, {sq.month_text('month')} AS month, return_pct FROM trimmed"""

EXACT_QUARTILES_SQL = f"""WITH {sq.RETURNS_CTES},
{sq.exact_fences_ctes()}
SELECT q1, q3, q3 - q1 AS iqr FROM quartiles"""

MONTHLY_MEAN_RETURN_SQL = f"""WITH {sq.RETURNS_CTES}
SELECT {sq.month_text('month')} AS month, avg(return_pct) AS avg_return, count(*) AS n_series
FROM returns GROUP BY month"""

GROWTH_FACTOR_SQL = f"""WITH {sq.INDEX_CTES}
SELECT {sq.month_text('month')} AS month, avg_return, multiplier, cum_growth FROM growth"""

BASE_VALUE_SQL = f"""WITH {sq.bench_months('RHPI_SA', 'sa')}
SELECT 'RHPI_SA' AS series_code, '2000-01' AS base_month, value AS base_value
FROM sa WHERE month = DATE '2000-01-01'"""

REBASED_BENCHMARK_SQL = f"""WITH {sq.bench_months(None, 'b')}
SELECT b.series_code, {sq.month_text('b.month')} AS month, b.value, b.value / base.value * 100 AS rebased_index
FROM b JOIN (SELECT series_code, value FROM b WHERE month = DATE '2000-01-01') base USING (series_code)"""

BENCHMARK_MONTHS_SQL = f"""WITH {sq.bench_months(None, 'b')}
SELECT series_code, {sq.month_text('month')} AS month, value FROM b"""

BENCHMARK_PROBLEMS_SQL = """WITH per_month AS (
  SELECT series_code, CAST(date_trunc('month', observation_date) AS DATE) AS month,
         count(*) AS n_rows, count(value) AS n_values
  FROM home_price_index GROUP BY 1, 2),
spans AS (SELECT series_code, min(month) AS lo, max(month) AS hi FROM per_month GROUP BY 1),
calendar AS (
  SELECT series_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans),
full_months AS (
  SELECT c.series_code, c.month, coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_values, 0) AS n_values
  FROM calendar c LEFT JOIN per_month p USING (series_code, month))
SELECT series_code, strftime(month, '%Y-%m') AS month, 'missing' AS kind, n_rows FROM full_months WHERE n_rows = 0
UNION ALL
SELECT series_code, strftime(month, '%Y-%m'), 'null_value', n_rows FROM full_months WHERE n_rows > 0 AND n_values = 0
UNION ALL
SELECT series_code, strftime(month, '%Y-%m'), 'multiple', n_rows FROM full_months WHERE n_rows >= 2"""

_FILE_POINTS = f"""{sq.by_header_cte()},
valid AS (
  SELECT file_path AS series, {sq.leading_date(sq.named('date'))} AS day, {sq.decimal(sq.named('adj_close'))} AS price
  FROM aligned
  WHERE {sq.leading_date(sq.named('date'))} IS NOT NULL AND {sq.decimal(sq.named('adj_close'))} > 0)"""

FILE_INDEX_VS_BENCHMARK_SQL = f"""WITH {sq.comparison_ctes(_FILE_POINTS)}
SELECT {sq.month_text('month')} AS month, stock_index, housing_index FROM comparison ORDER BY month"""
