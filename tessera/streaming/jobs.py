"""Structured Streaming and incremental versions of the batch jobs.

Every streaming job keeps its progress in a checkpoint folder, so a stopped
job restarts after the last committed micro-batch.  Sinks are idempotent per
micro-batch: ``foreachBatch`` writers either write into a folder named by the
batch id (a replayed batch overwrites its own output) or upsert absolute
values, and the built-in file sink is exactly-once by its commit log.

Landing formats read as streams:

``lines``  Parquet files of line-table rows (``file_path, file_modified,
           line_no, line``), each file holding whole delivered files;
``text``   the raw CSV files themselves, one file per delivered asset file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.dates import month_from_text, month_start, month_text
from tessera.functions.numbers import is_finite, plain_mean, safe_ratio
from tessera.operators import benchmark as bm
from tessera.operators.prices import PRICE_TABLE_COLUMNS
from tessera.plans.correlation import lag_first
from tessera.sources import price_files as pf
from tessera.sources.lines import lines_except_file, lines_of_file
from tessera.sources.tables import LINES_SCHEMA, PRICE_TABLE_SCHEMA
from tessera.sources.workspace import hadoop_path, work_dir
from tessera.streaming.upsert import read_table_or_none, upsert_partitions

BENCHMARK_FILE = "RHPI_NSA.csv"
# A table that a stream keeps current is spread over so many partitions.
TABLE_PARTS = 32


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# --------------------------------------------------------------------------
# Sources
# --------------------------------------------------------------------------


def line_stream(spark: SparkSession, landing: str, fmt: str = "lines", max_files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """A stream of line-table rows from a landing folder, files taken in modification order."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt == "lines":
        return reader.schema(LINES_SCHEMA).parquet(landing)
    if fmt == "text":
        files = reader.option("wholetext", True).format("text").load(landing).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("file_modified"),
            F.regexp_replace("value", r"\n$", "").alias("content"),
        )
        return files.select(
            "file_path", "file_modified", F.posexplode(F.split("content", "\n", -1)).alias("pos", "line")
        ).select("file_path", "file_modified", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
    raise ValueError(f"unknown landing format {fmt!r}")


def table_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of rows from Parquet files landing in a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows written by a per-batch sink (``<path>/batch_id=<n>/``), or ``None`` before the first batch."""
    df = read_table_or_none(spark, path)
    return None if df is None else df.drop("batch_id")


def replace_changed(spark: SparkSession, changed: DataFrame, table: str, keys: list[str], series: str) -> None:
    """Replace the changed rows of a micro-batch in the table at ``table``, which has one row per ``keys``.

    The table is partitioned by a hash of the series, in the column ``part``.
    Prices arrive per asset with their whole history, so a batch touches nearly
    every month but few series.
    """
    # The upsert reads the changes several times, so the stream computes them once.
    # Spark turns adaptive execution off in a stream's own session; in the
    # caller's, small partitions share tasks and files.
    path = work_dir(spark, "changed_rows", fresh=True)
    changed.withColumn("part", F.pmod(F.hash(series), F.lit(TABLE_PARTS))).write.parquet(path)
    upsert_partitions(spark.read.parquet(path), table, keys, "part")
    made, fs = hadoop_path(spark, path)
    fs.delete(made, True)


# --------------------------------------------------------------------------
# Consolidated table from landing files
# --------------------------------------------------------------------------


def ingest_price_files(spark: SparkSession, landing: str, table: str, checkpoint: str, fmt: str = "lines",
                       max_files_per_trigger: int | None = 1, available_now: bool = True,
                       processing_time: str | None = None, benchmark_file: str = BENCHMARK_FILE) -> StreamingQuery:
    """Append each arriving batch of per-asset files to the consolidated table at ``table``.

    Files are parsed by header name as in the batch consolidation.  A batch's
    rows go to ``<table>/batch_id=<id>``, overwritten if the batch is replayed,
    so a restart never applies a file twice.
    """
    lines = lines_except_file(line_stream(spark, landing, fmt, max_files_per_trigger), benchmark_file)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = pf.consolidate_price_files(batch)
        rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return _start(lines.writeStream.foreachBatch(write_batch), checkpoint, available_now, processing_time)


# --------------------------------------------------------------------------
# Monthly means maintained from a stream of price rows
# --------------------------------------------------------------------------


def monthly_mean_stream(spark: SparkSession, prices: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep ``ticker, month, monthly_avg_close`` current as price rows stream in.

    A streaming aggregation holds the running sum and count per ticker-month
    in the state store (no watermark: late rows for old months still count);
    each micro-batch emits the changed ticker-months, which replace their rows
    in the result table.
    """
    usable = prices.where(F.col("trade_date").isNotNull() & is_finite("close"))
    means = usable.groupBy("ticker", month_text("trade_date").alias("month")).agg(
        plain_mean("close").alias("monthly_avg_close")
    )

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        replace_changed(spark, changed, table, ["ticker", "month"], "ticker")

    writer = means.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now, processing_time)


# --------------------------------------------------------------------------
# Mixed feed routed into two sinks
# --------------------------------------------------------------------------


def feed_split_stream(spark: SparkSession, lines: DataFrame, sink_root: str, checkpoint: str,
                      close_pos: int = pf.CONSOLIDATED_CLOSE_POS, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Route feed lines as they arrive into ``<sink_root>/prices`` and ``<sink_root>/benchmark``."""
    routed = pf.split_mixed_feed(lines, close_pos)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        pf.feed_prices(batch).write.mode("overwrite").parquet(f"{sink_root}/prices/batch_id={batch_id}")
        pf.feed_benchmark(batch).write.mode("overwrite").parquet(f"{sink_root}/benchmark/batch_id={batch_id}")
        batch.unpersist()

    return _start(routed.writeStream.foreachBatch(write_batch), checkpoint, available_now, processing_time)


# --------------------------------------------------------------------------
# Correlation table refreshed after each batch of raw files
# --------------------------------------------------------------------------

MONTHLY_STATE_KEYS = ["kind", "series", "month"]


def correlations_from_state(state: DataFrame, min_pairs: int = 12) -> DataFrame:
    """Lag-first correlations from the stored per-month aggregates of prices and benchmark."""
    prices = state.where(F.col("kind") == "price").select(
        F.col("series").alias("ticker"),
        month_from_text("month").alias("month"),
        F.when(F.col("value_min") == F.col("value_max"), F.col("value_min"))
        .otherwise(safe_ratio("value_sum", "value_count"))
        .alias("avg_price"),
    )
    bench = state.where(F.col("kind") == "benchmark").select(
        month_from_text("month").alias("month"), F.col("latest.value").alias("value")
    )
    return lag_first(prices, bench, min_pairs)


def correlation_refresh_stream(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str,
                               benchmark_file: str = BENCHMARK_FILE, min_pairs: int = 12,
                               available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep ``<root>/correlations`` equal to the lag-first correlation of all lines received.

    Price lines (cleaned by position, so a file may span batches) and
    benchmark lines are aggregated per month in the state store: sum and count
    of closes per ticker-month, the latest observation per benchmark month.
    Each batch upserts the changed months into ``<root>/monthly_state`` and
    replaces the correlation table, computed from those monthly rows only.
    """
    prices = pf.ingest_price_lines(lines_except_file(lines, benchmark_file)).select(
        F.lit("price").alias("kind"), F.col("ticker").alias("series"), "month",
        F.col("close").alias("value"), F.lit(None).cast("date").alias("day"),
    )
    bench = pf.ingest_benchmark_lines(lines_of_file(lines, benchmark_file)).select(
        F.lit("benchmark").alias("kind"), F.lit("").alias("series"), "month",
        F.col("value"), F.col("observation_date").alias("day"),
    )
    monthly = prices.unionByName(bench).groupBy(*MONTHLY_STATE_KEYS).agg(
        F.sum("value").alias("value_sum"),
        F.count("value").alias("value_count"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
        F.max(F.struct(F.col("day"), F.col("value"))).alias("latest"),
    )
    state_path, result_path = f"{root}/monthly_state", f"{root}/correlations"

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        replace_changed(spark, changed, state_path, MONTHLY_STATE_KEYS, "series")
        state = spark.read.parquet(state_path)
        correlations_from_state(state, min_pairs).write.mode("overwrite").parquet(result_path)

    writer = monthly.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now, processing_time)


# --------------------------------------------------------------------------
# Month-end prices finalized by event time
# --------------------------------------------------------------------------


def month_end_finalize_stream(spark: SparkSession, prices: DataFrame, sink: str, checkpoint: str,
                              delay: str = "1 day", available_now: bool = True,
                              processing_time: str | None = None) -> StreamingQuery:
    """Emit each ticker's month-end adjusted close once a later month has begun.

    The event time of a row is the start of its month.  The watermark trails
    the latest month by ``delay``; with less than a month, the latest month
    stays open and all earlier ones are final.  A final ticker-month is
    appended to the Parquet sink once, by the batch after the one that brought
    a later month, and rows that arrive for it after that are dropped.  Rows without a usable price still show that time has passed.  The
    state per ticker-month is one ``(day, price)`` pair: the latest day, ties
    by the highest price.
    """
    usable = is_finite("adj_close") & (F.col("adj_close") > 0)
    dated = prices.where(F.col("trade_date").isNotNull()).select(
        "ticker",
        F.when(usable, F.struct(F.to_date("trade_date").alias("day"), F.col("adj_close").alias("price"))).alias("quote"),
        F.to_timestamp(month_start("trade_date")).alias("month_start"),
    )
    finals = (
        dated.withWatermark("month_start", delay)
        .groupBy("ticker", "month_start")
        .agg(F.max("quote").alias("last"))
        .where("last is not null")
        .select(
            "ticker",
            month_text("month_start").alias("month"),
            F.col("last.price").alias("price"),
            F.col("last.day").alias("last_day"),
        )
    )
    writer = finals.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _start(writer, checkpoint, available_now, processing_time)


# --------------------------------------------------------------------------
# Stored monthly means refreshed by increments (batch)
# --------------------------------------------------------------------------

MONTHLY_STOCKS_COLUMNS = ("ticker", "month", "close_sum", "close_count", "close_min", "close_max", "monthly_avg_close")


def _with_mean(sums: DataFrame) -> DataFrame:
    """Add the mean; closes that are all equal have exactly their own value as mean."""
    mean = F.when(F.col("close_min") == F.col("close_max"), F.col("close_min")).otherwise(F.col("close_sum") / F.col("close_count"))
    return sums.select(*MONTHLY_STOCKS_COLUMNS[:-1], mean.alias("monthly_avg_close"))


def monthly_sums(prices: DataFrame) -> DataFrame:
    """Sum, count and range of usable closes per ticker and ``yyyy-MM`` month, with their mean."""
    usable = prices.where(F.col("trade_date").isNotNull() & is_finite("close"))
    sums = usable.groupBy("ticker", month_text("trade_date").alias("month")).agg(
        F.sum("close").alias("close_sum"),
        F.count(F.lit(1)).alias("close_count"),
        F.min("close").alias("close_min"),
        F.max("close").alias("close_max"),
    )
    return _with_mean(sums)


def _add_increment(stored: DataFrame, inc: DataFrame) -> DataFrame:
    keys = ["ticker", "month"]
    touched = stored.join(inc.select(*keys), keys, "left_semi")
    untouched = stored.join(inc.select(*keys), keys, "left_anti")
    merged = touched.unionByName(inc).groupBy(*keys).agg(
        F.sum("close_sum").alias("close_sum"),
        F.sum("close_count").alias("close_count"),
        F.min("close_min").alias("close_min"),
        F.max("close_max").alias("close_max"),
    )
    return untouched.unionByName(_with_mean(merged))


def refresh_monthly_stocks(increment: DataFrame, table: str, increment_id: str | None = None) -> DataFrame:
    """Merge newly landed price rows into the stored monthly means at ``table``.

    Only the months (partitions) the increment touches are rewritten; within
    them, ticker-months the increment does not touch keep their stored rows,
    and touched ones add the increment's sums.  Returns the table.

    An increment with an ``increment_id``, such as the name of its delivery,
    counts once, however often it is sent.
    """
    inc = monthly_sums(increment)
    upsert_partitions(inc, table, ["ticker", "month"], "month", merge=_add_increment, update_id=increment_id)
    return increment.sparkSession.read.parquet(table).select(*MONTHLY_STOCKS_COLUMNS)


__all__ = [
    "PRICE_TABLE_COLUMNS",
    "PRICE_TABLE_SCHEMA",
    "correlation_refresh_stream",
    "correlations_from_state",
    "feed_split_stream",
    "ingest_price_files",
    "line_stream",
    "month_end_finalize_stream",
    "monthly_mean_stream",
    "monthly_sums",
    "read_batches",
    "refresh_monthly_stocks",
    "table_stream",
]
