"""Correlation of each asset's monthly price changes with a home-price benchmark.

Two alignments are offered; they form the same pairs unless the benchmark has
an interior hole:

* **join first** (the SQL formulation): keep the ticker-months the benchmark
  covers, then take changes from the previous *joined* month, so a lag
  bridges a benchmark hole; flat series keep a null r.
* **lag first** (the map-reduce formulation): take changes between
  consecutive *observed* months, then look the benchmark up at both ends, so a
  hole removes both steps touching it; flat series are dropped.

Plan shape at scale: Parquet scan (pruned to three columns, null dates
filtered) -> partial/final hash aggregate per ticker-month -> broadcast join
with the month table -> one shuffle by ticker for the window -> aggregate per
ticker on the same partitioning.  Only monthly rows are shuffled after the
first aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import month_from_text
from tessera.functions.numbers import plain_mean
from tessera.operators import benchmark as bm
from tessera.operators import changes as ch
from tessera.operators import correlation as corr
from tessera.operators.prices import monthly_mean_by_start
from tessera.plans import sql_fragments as sq
from tessera.sources import price_files as pf
from tessera.sources import sinks
from tessera.sources import tables
from tessera.sources.lines import lines_except_file, lines_of_file
from tessera.sources.workspace import checkpoint_root, work_dir

DEFAULT_CODE = bm.DEFAULT_CODE
MIN_PAIRS = corr.MIN_PAIRS
BENCHMARK_FILE = "RHPI_NSA.csv"


# --------------------------------------------------------------------------
# DataFrame-level compositions
# --------------------------------------------------------------------------


def join_first_pairs(monthly: DataFrame, bench: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Paired changes after aligning months: ``*keys, month, avg_price, bench, prev_month, x, y``."""
    joined = ch.join_benchmark_month(monthly, bench)
    return ch.paired_changes(joined, keys)


def join_first(monthly: DataFrame, bench: DataFrame, min_pairs: int = MIN_PAIRS,
               keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Join-first correlation per series: ``*keys, months_correlated, pearson_correlation``.

    ``monthly``: ``*series keys, month (date), avg_price``.  ``bench``:
    ``month (date), value`` plus any benchmark key also listed in ``keys``.
    """
    pairs = ch.complete_pairs(join_first_pairs(monthly, bench, keys))
    stats = corr.pearson_by_series(pairs, list(keys))
    return corr.filter_min_support(stats, min_pairs).select(*keys, "months_correlated", "pearson_correlation")


def lag_first(monthly: DataFrame, bench: DataFrame, min_pairs: int = MIN_PAIRS,
              keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Lag-first correlation per series; series with a flat side give no row."""
    steps = ch.step_changes(monthly, bench, keys)
    stats = corr.filter_positive_variance(corr.pearson_by_series(steps, list(keys)))
    return corr.filter_min_support(stats, min_pairs).select(*keys, "months_correlated", "pearson_correlation")


def lines_monthly_mean(prices: DataFrame, series_col: str = "ticker", value_col: str = "close") -> DataFrame:
    """Mean value per series and ``yyyy-MM`` month text: ``ticker, month (date), avg_price``."""
    return prices.groupBy(F.col(series_col).alias("ticker"), month_from_text("month").alias("month")).agg(
        plain_mean(value_col).alias("avg_price")
    )


def _stored(spark: SparkSession, result: DataFrame) -> DataFrame:
    """Compute a small result once into the shared checkpoint folder.

    What is used several times, such as a result both written as text and
    returned, is checkpointed: that cuts the lineage back to the raw lines, so
    no use recomputes the job and a lost executor does not either.
    """
    checkpoint_root(spark)
    return result.checkpoint(eager=True)


def _require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise FileNotFoundError(f"{what} is missing or has no usable line")
    return df


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------


def _panel_and_bench(spark: SparkSession, data_dir: str, code: str):
    monthly = monthly_mean_by_start(tables.daily_prices(spark, data_dir))
    bench = bm.series_months(tables.home_price_index(spark, data_dir), code)
    return monthly, bench


def correlation_join_first(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE,
                           min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Join-first correlation of every ticker of ``daily_prices`` with benchmark ``code``."""
    monthly, bench = _panel_and_bench(spark, data_dir, code)
    return join_first(monthly, bench, min_pairs)


def correlation_lag_first(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE,
                          min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Lag-first correlation of every ticker with benchmark ``code``, ordered by ticker."""
    monthly, bench = _panel_and_bench(spark, data_dir, code)
    return lag_first(monthly, bench, min_pairs).orderBy("ticker")


def correlation_by_benchmark_series(spark: SparkSession, data_dir: str, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Join-first correlation against every benchmark series at once.

    The month table of all series is broadcast and joined once; the window
    and the aggregate are keyed by ``(series_code, ticker)``, so every series
    is handled in the same pass with no driver loop.
    """
    monthly = monthly_mean_by_start(tables.daily_prices(spark, data_dir))
    bench = bm.monthly_values(tables.home_price_index(spark, data_dir))
    return join_first(monthly, bench, min_pairs, keys=("series_code", "ticker"))


def correlation_window_stability(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE,
                                 window_months: int = 60, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Join-first correlation of every ticker over rolling windows, to see whether its link is stable."""
    from tessera.functions.dates import month_text

    pairs = ch.complete_pairs(_join_first_changes(spark, data_dir, code))
    return corr.rolling_correlation(pairs, window_months, min_pairs).withColumn("month", month_text("month"))


def lagged_correlation(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE, max_lag: int = 12,
                       min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Lag-first correlation of every ticker with earlier and later benchmark changes, to see which leads.

    A positive lag pairs a price change with the benchmark's change that many
    months later.  Lags with a flat side or too few pairs give no row.
    """
    steps = ch.lagged_step_changes(*_panel_and_bench(spark, data_dir, code), max_lag)
    stats = corr.filter_positive_variance(corr.pearson_by_series(steps, ["ticker", "lag_months"]))
    return corr.filter_min_support(stats, min_pairs).select(
        "ticker", "lag_months", F.col("months_correlated").alias("n_pairs"), "pearson_correlation"
    )


def correlation_significance(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE) -> DataFrame:
    """Which join-first correlations stand out from chance, with so many tickers tested at once."""
    return corr.significance(correlation_join_first(spark, data_dir, code))


def raw_file_correlation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         benchmark_file: str = BENCHMARK_FILE, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """The lag-first job from raw landing files to ``ticker TAB n TAB r`` text.

    Price lines of every file but the benchmark file are cleaned by position;
    the benchmark file's lines give one value per month.  The result is
    written as headerless TSV into ``out_dir`` (earlier output removed) and
    returned.  Fails when the benchmark file is missing.
    """
    lines = tables.price_lines(spark, data_dir)
    # Stored, so that the raw lines are read once for the benchmark and once for the prices.
    bench_obs = _stored(spark, pf.ingest_benchmark_lines(lines_of_file(lines, benchmark_file)))
    _require_rows(bench_obs, f"benchmark file {benchmark_file}")
    bench = bm.monthly_values(bench_obs, keys=()).select("month", "value")
    prices = pf.ingest_price_lines(lines_except_file(lines, benchmark_file))
    result = _stored(spark, lag_first(lines_monthly_mean(prices), bench, min_pairs))
    sinks.write_tsv(result, out_dir or work_dir(spark, "raw_file_correlation"))
    return result


def mixed_feed_correlation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           close_pos: int = pf.CONSOLIDATED_CLOSE_POS, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """The lag-first job over one mixed feed of price and benchmark lines.

    The feed is routed by field count; benchmark records give one value per
    month (latest day, then highest value).  Writes ``ticker TAB n TAB r``
    lines into ``out_dir`` and returns the correlations.
    """
    routed = pf.split_mixed_feed(tables.feed_lines(spark, data_dir), close_pos)
    bench = bm.monthly_values(pf.feed_benchmark(routed), date_col="day", keys=()).select("month", "value")
    monthly = lines_monthly_mean(pf.feed_prices(routed), series_col="series", value_col="value")
    result = _stored(spark, lag_first(monthly, bench, min_pairs))
    sinks.write_tsv(result, out_dir or work_dir(spark, "mixed_feed_correlation"))
    return result


def sink_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lag-first correlations as TSV lines and return the lines read back."""
    result = correlation_lag_first(spark, data_dir)
    path = out_dir or work_dir(spark, "correlations_tsv")
    sinks.write_tsv(result, path)
    return sinks.read_lines(spark, path)


def reconcile_correlations(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE,
                           tolerance: float = 1e-6) -> DataFrame:
    """Cross-check the join-first and lag-first results per ticker."""
    monthly, bench = _panel_and_bench(spark, data_dir, code)
    return corr.reconcile(join_first(monthly, bench), lag_first(monthly, bench), tolerance)


def top_correlated(spark: SparkSession, data_dir: str, k: int = 10, min_pairs: int = 100) -> DataFrame:
    """The ``k`` best join-first correlations among tickers with ``min_pairs`` pairs.

    The default of 100 pairs suits decades-long histories; pass a lower
    value, such as 60, for panels whose histories are shorter.
    """
    return corr.top_correlated(correlation_join_first(spark, data_dir), k, min_pairs)


def correlation_summary(spark: SparkSession, data_dir: str, min_pairs: int = 100, cut: float = 0.2) -> DataFrame:
    """Headline figures of the join-first correlations (see :func:`tessera.operators.correlation.summary`)."""
    return corr.summary(correlation_join_first(spark, data_dir), min_pairs, cut)


def sort_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join-first correlations ordered by r (nulls last, then ticker), with their position."""
    return corr.order_by_correlation(corr.with_position(correlation_join_first(spark, data_dir)))


# ---- building blocks exposed as jobs -------------------------------------


def _join_first_changes(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE) -> DataFrame:
    monthly, bench = _panel_and_bench(spark, data_dir, code)
    return join_first_pairs(monthly, bench)


def paired_changes(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE) -> DataFrame:
    """Fractional month-over-month changes of mean close and benchmark, after aligning months."""
    from tessera.functions.dates import month_text

    return _join_first_changes(spark, data_dir, code).select(
        "ticker", month_text("month").alias("month"),
        F.col("x").alias("stock_pct_change"), F.col("y").alias("housing_pct_change"),
    )


def filter_complete_pairs(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE) -> DataFrame:
    """Paired changes with both changes defined."""
    changes = paired_changes(spark, data_dir, code)
    return changes.where(F.col("stock_pct_change").isNotNull() & F.col("housing_pct_change").isNotNull())


def _pairs(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE) -> DataFrame:
    return ch.complete_pairs(_join_first_changes(spark, data_dir, code))


def pair_moments(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE) -> DataFrame:
    """Per-ticker count and raw sums of the join-first pairs."""
    return corr.pair_moments(_pairs(spark, data_dir, code))


def pearson_by_series(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE) -> DataFrame:
    """Per-ticker correlation of the join-first pairs with no minimum support."""
    return corr.pearson_by_series(_pairs(spark, data_dir, code)).drop("var_product")


def filter_min_support(spark: SparkSession, data_dir: str, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Per-ticker correlations with at least ``min_pairs`` pairs."""
    return corr.filter_min_support(pearson_by_series(spark, data_dir), min_pairs)


def filter_defined_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker correlations that are defined."""
    return corr.filter_defined_correlation(pearson_by_series(spark, data_dir))


def join_benchmark_month(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE) -> DataFrame:
    """Monthly mean closes with the benchmark value of their month (covered months only)."""
    from tessera.functions.dates import month_text

    monthly, bench = _panel_and_bench(spark, data_dir, code)
    return ch.join_benchmark_month(monthly, bench).select(
        "ticker", month_text("month").alias("month"),
        F.col("avg_price").alias("monthly_avg_close"), F.col("bench").alias("housing_index"),
    )


def join_benchmark_endpoints(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE) -> DataFrame:
    """Steps between observed months with the benchmark value at both ends."""
    from tessera.functions.dates import month_text

    monthly, bench = _panel_and_bench(spark, data_dir, code)
    ends = ch.join_benchmark_endpoints(ch.with_previous(monthly, ("avg_price",)), bench)
    return ends.select(
        "ticker",
        month_text("prev_month").alias("prev_month"),
        month_text("month").alias("month"),
        F.col("prev_avg_price").alias("prev_avg_close"),
        F.col("avg_price").alias("monthly_avg_close"),
        "prev_value",
        "value",
    )


def lag_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean closes with the previous observed month and its mean."""
    return ch.lag_previous(monthly_mean_by_start(tables.daily_prices(spark, data_dir)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

JOIN_FIRST_CORRELATION_SQL = f"""WITH {sq.JOIN_FIRST_CTES}
SELECT * FROM join_first"""

LAG_FIRST_CORRELATION_SQL = f"""WITH {sq.MONTHLY_CTE},
{sq.bench_months()},
{sq.lag_first_ctes()}
SELECT * FROM lag_first"""

CORRELATION_PER_BENCHMARK_SERIES_SQL = f"""WITH {sq.MONTHLY_CTE},
{sq.bench_months(None)},
joined AS (SELECT b.series_code, m.ticker, m.month, m.m, b.value AS b FROM monthly m JOIN bench b USING (month)),
changes AS (
  SELECT series_code, ticker, month,
         (m - lag(m) OVER w) / NULLIF(lag(m) OVER w, 0) AS x,
         (b - lag(b) OVER w) / NULLIF(lag(b) OVER w, 0) AS y
  FROM joined WINDOW w AS (PARTITION BY series_code, ticker ORDER BY month)),
pairs AS (SELECT * FROM changes WHERE x IS NOT NULL AND y IS NOT NULL)
{sq.pearson_select('series_code, ticker', 'pairs', 12)}"""

PAIRED_CHANGES_SQL = f"""WITH {sq.JOIN_FIRST_PAIRS_CTES}
SELECT ticker, {sq.month_text('month')} AS month, x AS stock_pct_change, y AS housing_pct_change FROM changes"""

COMPLETE_PAIRS_SQL = f"""WITH {sq.JOIN_FIRST_PAIRS_CTES}
SELECT ticker, {sq.month_text('month')} AS month, x AS stock_pct_change, y AS housing_pct_change FROM pairs"""

PAIR_SUMS_SQL = f"""WITH {sq.JOIN_FIRST_PAIRS_CTES}
SELECT ticker, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y, sum(x * y) AS sum_xy,
       sum(x * x) AS sum_xx, sum(y * y) AS sum_yy
FROM pairs GROUP BY ticker"""

PEARSON_NO_MINIMUM_SQL = f"""WITH {sq.JOIN_FIRST_PAIRS_CTES}
{sq.pearson_select('ticker', 'pairs')}"""

PEARSON_MIN_SUPPORT_SQL = f"""WITH {sq.JOIN_FIRST_PAIRS_CTES},
p AS ({sq.pearson_select('ticker', 'pairs')})
SELECT * FROM p WHERE months_correlated >= 12"""

PEARSON_DEFINED_SQL = f"""WITH {sq.JOIN_FIRST_PAIRS_CTES},
p AS ({sq.pearson_select('ticker', 'pairs')})
SELECT * FROM p WHERE pearson_correlation IS NOT NULL"""

BENCHMARK_JOINED_MONTHS_SQL = f"""WITH {sq.MONTHLY_CTE},
{sq.bench_months()}
SELECT m.ticker, {sq.month_text('m.month')} AS month, m.m AS monthly_avg_close, b.value AS housing_index
FROM monthly m JOIN bench b USING (month)"""

BENCHMARK_ENDPOINTS_SQL = f"""WITH {sq.MONTHLY_CTE},
{sq.bench_months()},
lagged AS (
  SELECT ticker, month, m, lag(month) OVER w AS pm, lag(m) OVER w AS mp
  FROM monthly WINDOW w AS (PARTITION BY ticker ORDER BY month))
SELECT l.ticker, {sq.month_text('l.pm')} AS prev_month, {sq.month_text('l.month')} AS month,
       l.mp AS prev_avg_close, l.m AS monthly_avg_close, bp.value AS prev_value, b.value AS value
FROM lagged l JOIN bench b ON b.month = l.month JOIN bench bp ON bp.month = l.pm"""

PREVIOUS_OBSERVED_MONTH_SQL = f"""WITH {sq.MONTHLY_CTE}
SELECT ticker, {sq.month_text('month')} AS month, m AS monthly_avg_close,
       {sq.month_text('lag(month) OVER w')} AS prev_month, lag(m) OVER w AS prev_avg_close
FROM monthly WINDOW w AS (PARTITION BY ticker ORDER BY month)"""

RECONCILED_CORRELATIONS_SQL = f"""WITH {sq.JOIN_FIRST_CTES},
{sq.lag_first_ctes()},
a AS (SELECT ticker, pearson_correlation AS r,
             CASE WHEN pearson_correlation IS NOT NULL
                  THEN rank() OVER (ORDER BY pearson_correlation DESC NULLS LAST) END AS rk FROM join_first),
b AS (SELECT ticker, pearson_correlation AS r,
             CASE WHEN pearson_correlation IS NOT NULL
                  THEN rank() OVER (ORDER BY pearson_correlation DESC NULLS LAST) END AS rk FROM lag_first)
SELECT coalesce(a.ticker, b.ticker) AS ticker, a.r AS r_a, b.r AS r_b,
       CAST(a.rk AS INTEGER) AS rank_a, CAST(b.rk AS INTEGER) AS rank_b,
       CASE WHEN b.ticker IS NULL THEN 'only_a' WHEN a.ticker IS NULL THEN 'only_b'
            WHEN a.r IS NULL AND b.r IS NULL THEN 'match'
            WHEN abs(a.r - b.r) <= 1e-6 THEN 'match' ELSE 'differ' END AS status
FROM a FULL OUTER JOIN b ON a.ticker = b.ticker"""

TOP_CORRELATED_SQL = f"""WITH {sq.JOIN_FIRST_CTES}
SELECT ticker, months_correlated, pearson_correlation,
       CAST(row_number() OVER (ORDER BY pearson_correlation DESC, ticker) AS INTEGER) AS rank
FROM join_first WHERE pearson_correlation IS NOT NULL AND months_correlated >= 100
ORDER BY pearson_correlation DESC, ticker LIMIT 10"""

CORRELATION_HEADLINES_SQL = f"""WITH {sq.JOIN_FIRST_CTES}
SELECT count(*) AS n_series,
       max(pearson_correlation) FILTER (WHERE months_correlated >= 100) AS best_r,
       CAST(count(*) FILTER (WHERE abs(pearson_correlation) < 0.2) AS DOUBLE)
         / NULLIF(count(pearson_correlation), 0) AS weak_share
FROM join_first"""

CORRELATION_ORDER_SQL = f"""WITH {sq.JOIN_FIRST_CTES}
SELECT *, CAST(row_number() OVER (ORDER BY pearson_correlation DESC NULLS LAST, ticker) AS INTEGER) AS position
FROM join_first"""

_RAW_BENCH = f"""raw_bench AS (
  SELECT {sq.leading_date(sq.strip(sq.fields(sq.strip('line')) + '[1]'))} AS d,
         {sq.decimal(sq.strip(sq.fields(sq.strip('line')) + '[2]'))} AS v,
         {sq.fields(sq.strip('line'))} AS fs
  FROM price_lines WHERE {sq.file_name('file_path')} = 'RHPI_NSA.csv'),
bench AS (
  SELECT month, value FROM (
    SELECT CAST(date_trunc('month', d) AS DATE) AS month, v AS value,
           row_number() OVER (PARTITION BY date_trunc('month', d) ORDER BY d DESC, v DESC) AS rn
    FROM raw_bench
    WHERE len(fs) = 2 AND upper({sq.strip('fs[1]')}) NOT IN ('OBSERVATION_DATE', 'DATE', 'RECORD_DATE')
      AND d IS NOT NULL AND v IS NOT NULL) WHERE rn = 1)"""

RAW_FILE_CORRELATION_SQL = f"""WITH {sq.positional_rules_cte()},
{_RAW_BENCH},
monthly AS (
  SELECT ticker, CAST(strptime(substr(first, 1, 7) || '-01', '%Y-%m-%d') AS DATE) AS month, CASE WHEN min(close) = max(close) THEN min(close) ELSE avg(close) END AS m
  FROM judged WHERE reason IS NULL GROUP BY 1, 2),
{sq.lag_first_ctes()}
SELECT * FROM lag_first"""

_FEED = f"""feed AS (
  SELECT {sq.trimmed_fields(sq.strip('line'))} AS fs FROM feed_lines),
routed AS (
  SELECT CASE WHEN len(fs) >= 7 AND fs[1] NOT IN ('Ticker', 'Symbol') THEN 'price'
              WHEN len(fs) = 2 AND upper(fs[1]) NOT IN ('DATE', 'OBSERVATION_DATE')
                   AND NOT contains(upper(fs[1]), 'RECORD_DATE') THEN 'benchmark' END AS kind,
         fs FROM feed),
records AS (
  SELECT kind, CASE WHEN kind = 'price' THEN fs[1] END AS series,
         {sq.leading_date("CASE WHEN kind = 'price' THEN fs[2] ELSE fs[1] END")} AS day,
         {sq.decimal("CASE WHEN kind = 'price' THEN fs[4] ELSE fs[2] END")} AS value
  FROM routed WHERE kind IS NOT NULL),
kept AS (SELECT * FROM records WHERE day IS NOT NULL AND value IS NOT NULL)"""

MIXED_FEED_CORRELATION_SQL = f"""WITH {_FEED},
bench AS (
  SELECT month, value FROM (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, value,
           row_number() OVER (PARTITION BY date_trunc('month', day) ORDER BY day DESC, value DESC) AS rn
    FROM kept WHERE kind = 'benchmark') WHERE rn = 1),
monthly AS (
  SELECT series AS ticker, CAST(date_trunc('month', day) AS DATE) AS month, CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS m
  FROM kept WHERE kind = 'price' GROUP BY 1, 2),
{sq.lag_first_ctes()}
SELECT * FROM lag_first"""

FEED_RECORDS_SQL = f"""WITH {_FEED}
SELECT kind, series, day, {sq.month_text('day')} AS month, value FROM kept"""

CORRELATION_TSV_LINES_SQL = f"""WITH {sq.MONTHLY_CTE},
{sq.bench_months()},
{sq.lag_first_ctes()}
SELECT ticker || chr(9) || CAST(months_correlated AS VARCHAR) || chr(9)
       || printf('%.6f', round(pearson_correlation, 6)) AS line
FROM lag_first"""
