"""Jobs over raw landing files: consolidation, cleaning, validation and loading.

Raw files arrive as line tables (``file_path, file_modified, line_no, line``).
One scan covers the whole landing folder; per-file headers are a small table
joined back by ``file_path``.  Outputs replace earlier ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import series_first_dot, series_stem
from tessera.operators.revisions import delivered_days, delivery_changes, price_versions as versions_of
from tessera.plans import sql_fragments as sq
from tessera.sources import price_files as pf
from tessera.sources import sinks
from tessera.sources import tables
from tessera.sources.lines import lines_except_file, lines_of_file, lines_with_prefix
from tessera.sources.schema_inference import infer_column_types
from tessera.sources.workspace import lasting_dir, work_dir
from tessera.streaming.upsert import finish_interrupted_upsert, read_table_or_none, upsert_partitions

BENCHMARK_FILE = "RHPI_NSA.csv"
CHUNK_PREFIX = "combined_stocks"


def _asset_lines(spark: SparkSession, data_dir: str, benchmark_file: str = BENCHMARK_FILE) -> DataFrame:
    return lines_except_file(tables.price_lines(spark, data_dir), benchmark_file)


# ---- consolidation ---------------------------------------------------------


def consolidate_price_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            as_csv: bool = False) -> DataFrame:
    """Turn the landing folder's per-asset files into one ticker-first table.

    Writes Parquet (or one CSV with a header when ``as_csv``) into ``out_dir``,
    replacing earlier output, and returns the stored table.
    """
    table = pf.consolidate_price_files(_asset_lines(spark, data_dir))
    path = out_dir or work_dir(spark, "consolidated_prices")
    if as_csv:
        sinks.write_csv(table, path, single_file=True)
        return spark.read.schema(tables.PRICE_TABLE_SCHEMA).option("header", True).csv(path)
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def count_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that gave at least one consolidated row, and the number of rows."""
    parsed = pf.parse_price_files(_asset_lines(spark, data_dir))
    return parsed.agg(
        F.count_distinct("file_path").alias("n_files"), F.count(F.lit(1)).alias("n_rows")
    )


def scan_csv_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-asset files read by position into a typed table, tagged with their file."""
    return pf.scan_positional(_asset_lines(spark, data_dir))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-asset files stacked by header name, values as text."""
    return pf.union_by_name(_asset_lines(spark, data_dir))


def series_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's series id under the three naming rules (stem, first dot, whole path)."""
    paths = tables.price_lines(spark, data_dir).select("file_path").distinct()
    return paths.select(
        "file_path",
        series_stem("file_path").alias("series_stem"),
        series_first_dot("file_path").alias("series_first_dot"),
        F.col("file_path").alias("series_path"),
    )


# ---- positional cleaning -----------------------------------------------------


def ingest_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw price lines into ``ticker, month, close`` rows by position."""
    return pf.ingest_price_lines(_asset_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every price line the ingest drops, with the first rule it breaks, stored apart.

    The rejected lines are written to a quarantine table (Parquet) in
    ``out_dir`` and returned from it.
    """
    rejected = pf.quarantine_price_lines(_asset_lines(spark, data_dir))
    path = out_dir or work_dir(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field 2 of every price line with 3 or more fields, as text and as a finite double."""
    return pf.parse_close_fields(_asset_lines(spark, data_dir))


def ingest_benchmark_lines(spark: SparkSession, data_dir: str, benchmark_file: str = BENCHMARK_FILE) -> DataFrame:
    """Clean the benchmark file's lines into ``observation_date, month, value``."""
    return pf.ingest_benchmark_lines(lines_of_file(tables.price_lines(spark, data_dir), benchmark_file))


def split_mixed_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     close_pos: int = pf.CONSOLIDATED_CLOSE_POS) -> DataFrame:
    """Route the mixed feed into price and benchmark records, written as two outputs.

    The feed is parsed once: one write deals the records to the folders
    ``kind=price`` and ``kind=benchmark``.  Returns both kinds together, read back.
    """
    routed = pf.split_mixed_feed(tables.feed_lines(spark, data_dir), close_pos)
    root = out_dir or work_dir(spark, "mixed_feed")
    routed.write.mode("overwrite").partitionBy("kind").parquet(root)
    return spark.read.schema(routed.schema).parquet(root).select(routed.columns)


def load_price_table(spark: SparkSession, data_dir: str, table: str = "stock_prices",
                     database: str = sinks.DATABASE, location: str | None = None,
                     quote: str | None = None) -> DataFrame:
    """Bulk-load the consolidated chunks by position into a typed eight-column table.

    Creates the database and the table if absent, replaces the table's earlier
    version and returns the table, which later sessions find with
    :func:`tessera.sources.sinks.named_table`.  Pass ``quote`` for chunks whose
    fields are enclosed in that character.
    """
    rows = pf.load_consolidated_lines(lines_with_prefix(tables.feed_lines(spark, data_dir), CHUNK_PREFIX), quote)
    typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in tables.PRICE_TABLE_SCHEMA.fields])
    return sinks.replace_table(typed, table, location, database)


# ---- revisions ---------------------------------------------------------------

REVISION_COLUMNS = ("ticker", "trade_date", "adj_close", "close", "high", "low", "open", "volume")


def revision_rows(lines: DataFrame) -> DataFrame:
    """Parsed price rows with the ordering that decides revisions (file time, line number)."""
    parsed = pf.parse_price_files(lines)
    return parsed.select(
        *REVISION_COLUMNS,
        F.col("file_path").alias("source_path"),
        F.col("file_modified").alias("source_modified"),
        F.col("line_no").alias("source_line"),
    )


def latest_revisions(rows: DataFrame) -> DataFrame:
    """One row per ``(ticker, trade_date)``: the latest delivered file's last line.

    Keys hold a handful of deliveries each, so the window partitions are tiny;
    Spark limits each partition to its first row before and after the shuffle.
    Applying this to any union of earlier results and new rows gives the same
    table, whatever the batching, and re-applying a file changes nothing.
    """
    w = Window.partitionBy("ticker", "trade_date").orderBy(
        F.col("source_modified").desc(), F.col("source_line").desc(), F.col("source_path").desc()
    )
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def merge_revisions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` revision rows into ``current`` keyed by ticker and trade date."""
    rows = incoming if current is None else current.unionByName(incoming)
    return latest_revisions(rows)


def upsert_revisions(rows: DataFrame, table: str) -> None:
    """Upsert revision rows into the consolidated table at ``table`` (partitioned by month).

    Within the months the rows touch, only rows that beat the stored row of
    their ticker and day (a later file, then a later line) are written, and
    only the months holding such rows are rewritten.  Merging files one at a
    time, in any batches or all at once gives the same table, and merging a
    file again leaves the table as it is without rewriting it.
    """
    spark = rows.sparkSession
    keys = ["ticker", "trade_date"]
    rank = F.struct("source_modified", "source_line", "source_path")
    incoming = latest_revisions(rows).withColumn("month", F.date_format("trade_date", "yyyy-MM"))
    finish_interrupted_upsert(spark, table, "month")
    current = read_table_or_none(spark, table)
    if current is not None:
        touched = incoming.select("month").distinct()
        stored = current.join(touched, "month", "left_semi").select(*keys, rank.alias("_stored"))
        incoming = (
            incoming.join(stored, keys, "left")
            .where(F.col("_stored").isNull() | (rank > F.col("_stored")))
            .drop("_stored")
        )
        if incoming.isEmpty():
            return
    upsert_partitions(incoming, table, keys, "month", merge=lambda kept, new: merge_revisions(kept, new))


def merge_price_revisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert every delivered per-asset file into the consolidated table, latest delivery winning.

    The table lives in ``out_dir`` (by default a folder of the warehouse named
    for the data folder), so a later session re-merges into the same table, and
    a rerun leaves it unchanged.
    """
    path = out_dir or lasting_dir(spark, f"merged_prices/{_folder_key(data_dir)}")
    upsert_revisions(revision_rows(_asset_lines(spark, data_dir)), path)
    return spark.read.parquet(path).select(*REVISION_COLUMNS, "source_path")


def _folder_key(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def load_quoted_corrections(spark: SparkSession, data_dir: str, table: str = "price_corrections",
                            location: str | None = None) -> DataFrame:
    """Bulk-load correction files, whose quoted company names hold commas, into a typed table."""
    rows = pf.load_correction_lines(tables.correction_lines(spark, data_dir))
    return sinks.replace_table(rows, table, location)


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each later delivery of a ticker changed, month by month: days, columns and mean close.

    Deliveries are the per-asset files and the correction files.
    """
    return delivery_changes(_delivered(spark, data_dir))


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the per-asset files and of the correction files together."""
    delivered = pf.parse_price_files(_asset_lines(spark, data_dir))
    corrected = pf.load_correction_lines(tables.correction_lines(spark, data_dir)).select(delivered.columns)
    return delivered.unionByName(corrected)


def extend_versions(rows: DataFrame, table: str) -> None:
    """Add the rows of later files to the table of price versions at ``table``, rewriting the months they touch."""
    days = delivered_days(rows).withColumn("month", F.date_format("trade_date", "yyyy-MM"))

    def merge(kept: DataFrame, new: DataFrame) -> DataFrame:
        return versions_of(kept.unionByName(new).drop("valid_to"))

    upsert_partitions(versions_of(days), table, ["ticker", "trade_date", "source_path"], "month", merge)


def price_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each daily price with the time it held, to repeat an analysis on the data as known then.

    The versions are a stored table in ``out_dir``, by default in the warehouse.
    Files that it already holds change nothing in it.
    """
    path = out_dir or lasting_dir(spark, f"price_versions/{_folder_key(data_dir)}")
    extend_versions(_delivered(spark, data_dir), path)
    return spark.read.parquet(path).select(*REVISION_COLUMNS, "source_path", "valid_from", "valid_to")


def infer_folder_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of each column of the landing folder's files, with the value counts that decide it."""
    return infer_column_types(_asset_lines(spark, data_dir))


# ---- stages and sinks --------------------------------------------------------


def sink_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None, single_file: bool = False) -> DataFrame:
    """Write the trimmed returns as CSV with a header and return the rows read back."""
    from tessera.plans import index

    returns = index.trimmed(index.panel_returns(tables.daily_prices(spark, data_dir)))
    rows = returns.select(
        F.date_format("month", "yyyy-MM").alias("month"), F.col("return_pct").alias("monthly_return_pct")
    )
    path = out_dir or work_dir(spark, "returns_csv")
    sinks.write_csv(rows, path, single_file=single_file)
    return spark.read.schema(index.RETURNS_SCHEMA).option("header", True).csv(path)


def materialize_stage(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Store the monthly mean stage as table ``monthly_stocks`` and return it read back.

    A later session finds it with :func:`tessera.sources.sinks.named_table`.
    """
    from tessera.operators.prices import monthly_mean

    stage = monthly_mean(tables.daily_prices(spark, data_dir))
    return sinks.replace_table(stage, "monthly_stocks", location)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

_NAMED_PRICES = ", ".join(f"{sq.decimal(sq.named(c))} AS {c}" for c in ("adj_close", "close", "high", "low", "open"))

PARSED_PRICE_FILES_SQL = f"""WITH {sq.by_header_cte()},
parsed AS (
  SELECT {sq.stem('file_path')} AS ticker, {sq.leading_date(sq.named('date'))} AS d, {_NAMED_PRICES},
         {sq.whole(sq.named('volume'))} AS volume, file_path, file_modified, line_no
  FROM aligned)
SELECT ticker, CAST(d AS TIMESTAMP) AS trade_date, adj_close, close, high, low, open, volume
FROM parsed WHERE d IS NOT NULL"""

CONSOLIDATION_COUNTS_SQL = f"""WITH {sq.by_header_cte()}
SELECT count(DISTINCT file_path) AS n_files, count(*) AS n_rows
FROM aligned WHERE {sq.leading_date(sq.named('date'))} IS NOT NULL"""

_POSITIONAL = ", ".join(
    f"{sq.decimal('fs[' + str(i) + ']')} AS {c}" for i, c in enumerate(("adj_close", "close", "high", "low", "open"), 2)
)

POSITIONAL_SCAN_SQL = f"""WITH l AS (
  SELECT file_path, {sq.trimmed_fields('line')} AS fs FROM {sq.asset_lines()}
  WHERE line_no > 1 AND {sq.strip('line')} <> '')
SELECT file_path, {sq.leading_date('fs[1]')} AS date, {_POSITIONAL}, {sq.whole('fs[7]')} AS volume FROM l"""

_TEXT_COLS = ", ".join(f"nullif({sq.named(c)}, '') AS {c}" for _, c in sq.HEADER_NAMES)

NAME_ALIGNED_UNION_SQL = f"""WITH {sq.by_header_cte()}
SELECT file_path, {_TEXT_COLS} FROM aligned WHERE {sq.strip('line')} <> ''"""

SERIES_IDS_SQL = f"""SELECT DISTINCT file_path, {sq.stem('file_path')} AS series_stem,
       split_part({sq.file_name('file_path')}, '.', 1) AS series_first_dot, file_path AS series_path
FROM price_lines"""

CLEAN_PRICE_LINES_SQL = f"""WITH {sq.positional_rules_cte()}
SELECT ticker, substr(first, 1, 7) AS month, close FROM judged WHERE reason IS NULL"""

REJECTED_LINES_SQL = f"""WITH {sq.positional_rules_cte()}
SELECT file_path, line_no, reason FROM judged WHERE reason IS NOT NULL"""

CLOSE_FIELDS_SQL = f"""SELECT file_path, line_no, {sq.fields('line')}[3] AS raw,
       {sq.decimal(sq.strip(sq.fields('line') + '[3]'))} AS close
FROM {sq.asset_lines()} WHERE len({sq.fields('line')}) >= 3"""

BENCHMARK_LINES_SQL = f"""WITH l AS (
  SELECT {sq.trimmed_fields(sq.strip('line'))} AS fs FROM price_lines
  WHERE {sq.file_name('file_path')} = 'RHPI_NSA.csv'),
v AS (SELECT fs, {sq.leading_date('fs[1]')} AS d, {sq.decimal('fs[2]')} AS value FROM l)
SELECT d AS observation_date, strftime(d, '%Y-%m') AS month, value FROM v
WHERE len(fs) = 2 AND upper(fs[1]) NOT IN ('OBSERVATION_DATE', 'DATE', 'RECORD_DATE')
  AND d IS NOT NULL AND value IS NOT NULL"""

_LOAD_PRICES = ", ".join(
    f"{sq.decimal('fs[' + str(i) + ']')} AS {c}" for i, c in enumerate(("adj_close", "close", "high", "low", "open"), 3)
)

BULK_LOADED_ROWS_SQL = f"""WITH l AS (
  SELECT {sq.fields('line')} AS raw, {sq.trimmed_fields('line')} AS fs FROM feed_lines
  WHERE starts_with({sq.file_name('file_path')}, 'combined_stocks') AND line_no > 1 AND {sq.strip('line')} <> '')
SELECT nullif(raw[1], '') AS ticker, CAST({sq.leading_date('fs[2]')} AS TIMESTAMP) AS trade_date, {_LOAD_PRICES},
       {sq.whole('fs[8]')} AS volume
FROM l"""

LATEST_REVISIONS_SQL = f"""WITH {sq.by_header_cte()},
parsed AS (
  SELECT {sq.stem('file_path')} AS ticker, {sq.leading_date(sq.named('date'))} AS d, {_NAMED_PRICES},
         {sq.whole(sq.named('volume'))} AS volume, file_path, file_modified, line_no
  FROM aligned),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, d ORDER BY file_modified DESC, line_no DESC, file_path DESC) rn
  FROM parsed WHERE d IS NOT NULL)
SELECT ticker, CAST(d AS TIMESTAMP) AS trade_date, adj_close, close, high, low, open, volume, file_path AS source_path
FROM ranked WHERE rn = 1"""

STORED_MONTHLY_STOCKS_SQL = f"""WITH {sq.MONTHLY_CTE}
SELECT ticker, {sq.month_text('month')} AS month, m AS monthly_avg_close FROM monthly"""
