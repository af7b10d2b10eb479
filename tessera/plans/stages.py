"""The correlation job as staged SQL, every stage stored as a named table.

Each stage is a Spark SQL statement over the previous stage's table, so the
stored tables can be inspected, reused or rebuilt one at a time.  Storing a
stage also cuts the lineage: a lost executor recomputes from the last stored
stage, not from the raw prices.

Stages (database ``tessera``):

``monthly_stocks``           ticker, month, mean usable close
``joined_data``              covered months with the benchmark value
``feature_engineered_data``  fractional changes from the previous joined month
``final_correlation``        pair count and r per ticker, ordered by r
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import benchmark as bm
from tessera.sources import sinks
from tessera.sources import tables

MONTHLY_STOCKS_SQL = """
SELECT ticker,
       date_format(trade_date, 'yyyy-MM') AS month,
       CASE WHEN min(close) = max(close) THEN min(close) ELSE avg(close) END AS monthly_avg_close
FROM {prices}
WHERE trade_date IS NOT NULL AND close IS NOT NULL AND abs(close) < double('inf')
GROUP BY ticker, date_format(trade_date, 'yyyy-MM')
"""

JOINED_DATA_SQL = """
SELECT m.ticker, m.month, m.monthly_avg_close, b.value AS housing_index
FROM {db}.monthly_stocks m
JOIN {bench} b ON m.month = b.month
"""

FEATURE_ENGINEERED_SQL = """
SELECT ticker, month,
       try_divide(monthly_avg_close - lag(monthly_avg_close) OVER w, lag(monthly_avg_close) OVER w)
         AS stock_pct_change,
       try_divide(housing_index - lag(housing_index) OVER w, lag(housing_index) OVER w)
         AS housing_pct_change
FROM {db}.joined_data
WINDOW w AS (PARTITION BY ticker ORDER BY month)
"""

FINAL_CORRELATION_SQL = """
SELECT ticker,
       count(*) AS months_correlated,
       CASE WHEN var_pop(stock_pct_change) * var_pop(housing_pct_change) != 0
            THEN try_divide(covar_pop(stock_pct_change, housing_pct_change),
                            sqrt(var_pop(stock_pct_change) * var_pop(housing_pct_change)))
       END AS pearson_correlation
FROM {db}.feature_engineered_data
WHERE stock_pct_change IS NOT NULL AND housing_pct_change IS NOT NULL
GROUP BY ticker
HAVING count(*) >= {min_pairs}
ORDER BY pearson_correlation DESC NULLS LAST, ticker
"""


def sql_correlation_stages(spark: SparkSession, data_dir: str, code: str = bm.DEFAULT_CODE,
                           min_pairs: int = 12, root: str | None = None,
                           database: str = sinks.DATABASE) -> DataFrame:
    """Run the four SQL stages, storing (and on a rerun replacing) each as a table.

    Returns the final stage: ``ticker, months_correlated, pearson_correlation``
    ordered by r descending (nulls last), then ticker.
    """
    prices_view = "tessera_stage_prices"
    bench_view = "tessera_stage_benchmark"
    tables.daily_prices(spark, data_dir).createOrReplaceTempView(prices_view)
    bench = bm.benchmark_per_month(tables.home_price_index(spark, data_dir))
    bench.where(bench.series_code == code).select("month", "value").createOrReplaceTempView(bench_view)

    stages = (
        ("monthly_stocks", MONTHLY_STOCKS_SQL.format(prices=prices_view)),
        ("joined_data", JOINED_DATA_SQL.format(db=database, bench=bench_view)),
        ("feature_engineered_data", FEATURE_ENGINEERED_SQL.format(db=database)),
        ("final_correlation", FINAL_CORRELATION_SQL.format(db=database, min_pairs=int(min_pairs))),
    )
    result = None
    for name, sql in stages:
        result = sinks.replace_table(spark.sql(sql), name, root and f"{root}/{database}/{name}", database)
    return result.orderBy(result.pearson_correlation.desc_nulls_last(), result.ticker)
