"""Typed tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:

``daily_prices``      consolidated daily prices, one row per loaded line
``price_lines``       raw lines of a landing folder of per-asset CSV files
``correction_lines``  raw lines of quoted correction files, which hold days of many assets
``feed_lines``        raw lines of a mixed feed of consolidated chunks and a benchmark
``home_price_index``  monthly benchmark levels of several series

Readers only name the table; Catalyst prunes columns and pushes filters into
the Parquet scan from whatever the job selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DAILY_PRICES = "daily_prices"
PRICE_LINES = "price_lines"
CORRECTION_LINES = "correction_lines"
FEED_LINES = "feed_lines"
HOME_PRICE_INDEX = "home_price_index"

PRICE_COLUMNS = ("adj_close", "close", "high", "low", "open")

# The consolidated price table: ticker first, then the seven columns of a
# per-asset file.
PRICE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.TimestampNTZType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

# Raw lines of a folder of text files, as read with file metadata.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BENCHMARK_SCHEMA = T.StructType(
    [
        T.StructField("observation_date", T.DateType()),
        T.StructField("series_code", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DAILY_PRICES)


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICE_LINES)


def correction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORRECTION_LINES)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)


def home_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOME_PRICE_INDEX)
