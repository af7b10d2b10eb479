"""What later deliveries of price files change in the rows delivered before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import month_text
from tessera.sources.workspace import stored

VALUES = ("adj_close", "close", "high", "low", "open", "volume")


def delivery_changes(rows: DataFrame) -> DataFrame:
    """Changed days and mean closes per ticker, file and month, for every file after the ticker's first.

    ``rows`` has ``ticker, trade_date``, the :data:`VALUES` and the source
    columns ``file_path, file_modified, line_no``; rows without a ticker or date
    are ignored.  In a file the last line of a day counts.  Files apply in the
    order of ``file_modified``, then path, and replace the days they hold, nulls
    included.

    Each delivered day is compared only with the delivery before it.  The mean
    close of a month comes from running sums of what each file adds to it, so
    the work grows with the delivered rows, not with rows times files.
    """
    delivery = ["file_modified", "file_path"]
    days = (
        rows.where(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull())
        .groupBy("ticker", "trade_date", *delivery)
        .agg(F.max_by(F.struct(*VALUES), "line_no").alias("now"))
    )
    before = F.lag("now").over(Window.partitionBy("ticker", "trade_date").orderBy(*delivery))
    compared = days.withColumn("before", before)

    def differs(col: str):
        return F.col("before").isNotNull() & ~F.col(f"now.{col}").eqNullSafe(F.col(f"before.{col}"))

    def added(value):
        return F.sum(value("now.close") - value("before.close"))

    any_differs = F.col("before").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))
    months = compared.groupBy("ticker", month_text("trade_date").alias("month"), *delivery).agg(
        F.count_if(any_differs).alias("days_changed"),
        *[F.count_if(differs(col)).alias(f"changed_{col}") for col in VALUES],
        added(lambda c: F.coalesce(F.col(c), F.lit(0.0))).alias("_sum"),
        added(lambda c: F.col(c).isNotNull().cast("int")).alias("_days"),
    )
    so_far = Window.partitionBy("ticker", "month").orderBy(*delivery)
    means = months.withColumn(
        "mean_after", F.when(F.sum("_days").over(so_far) > 0, F.sum("_sum").over(so_far) / F.sum("_days").over(so_far))
    )
    first = F.min(F.struct(*delivery)).over(Window.partitionBy("ticker"))
    return (
        means.withColumn("mean_before", F.lag("mean_after").over(so_far))
        .withColumn("_first", first)
        .where(F.struct(*delivery) > F.col("_first"))
        .select("ticker", "file_path", "month", "days_changed", *[f"changed_{c}" for c in VALUES], "mean_before", "mean_after")
    )


def delivered_days(rows: DataFrame) -> DataFrame:
    """The last line of every ticker, day and file, with the file's path and time.

    Rows without a ticker or date are ignored.  A file's time is its latest
    ``file_modified``.  Output: ``ticker, trade_date``, the :data:`VALUES`,
    ``source_path, valid_from``.
    """
    times = stored(rows.groupBy("file_path").agg(F.max("file_modified").alias("valid_from")), "file_times")
    last = (
        rows.where(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull())
        .groupBy("ticker", "trade_date", "file_path")
        .agg(F.max_by(F.struct(*VALUES), "line_no").alias("now"))
    )
    return last.join(times, "file_path").select(
        "ticker", "trade_date", *[f"now.{c}" for c in VALUES], F.col("file_path").alias("source_path"), "valid_from"
    )


def price_versions(days: DataFrame) -> DataFrame:
    """Every version of each ticker and day, with the time from and to which it held.

    ``days`` has rows as from :func:`delivered_days`.  A row that repeats the values
    before it opens no version, so versions may be put in again with later
    rows: the result is that of all rows at once.
    """
    in_order = Window.partitionBy("ticker", "trade_date").orderBy("valid_from", "source_path")
    now = F.struct(*VALUES)
    opened = days.select("*", now.alias("now"), F.lag(now).over(in_order).alias("before")).where(
        F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before"))
    )
    return opened.withColumn("valid_to", F.lead("valid_from").over(in_order)).drop("now", "before")
