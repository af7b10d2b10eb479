"""Closes far off their surroundings, and stretches without trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import month_start
from tessera.functions.numbers import is_finite
from tessera.operators.prices import day_of

REACH = 10
FAR = 0.5


def price_spikes(prices: DataFrame, reach: int = REACH, far: float = FAR) -> DataFrame:
    """Closes that differ from the level around them by more than ``far`` of it.

    The level is the median of the day closes of the ``reach`` priced days before
    and after; a day's close is the median of its own.  Days with fewer than
    ``reach`` others nearby are not judged.  Output: ``ticker, trade_date, close,
    level, deviation_pct`` (null where the level is 0).
    """
    usable = prices.where(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull() & is_finite("close"))
    days = (
        usable.select("ticker", "trade_date", "close")
        .distinct()
        .groupBy("ticker", day_of("trade_date").alias("day"))
        .agg(F.median("close").alias("day_close"), F.collect_list(F.struct("trade_date", "close")).alias("quotes"))
    )
    by_day = Window.partitionBy("ticker").orderBy("day")
    around = F.array_sort(
        F.concat(F.collect_list("day_close").over(by_day.rowsBetween(-reach, -1)), F.collect_list("day_close").over(by_day.rowsBetween(1, reach)))
    )
    judged = days.withColumn("around", around).where(F.size("around") >= reach)
    level = F.expr("(around[(size(around) - 1) div 2] + around[size(around) div 2]) / 2")
    rows = judged.select("ticker", level.alias("level"), F.explode("quotes").alias("quote")).select("ticker", "quote.trade_date", "quote.close", "level")
    off = F.col("close") - F.col("level")
    return rows.where(F.abs(off) > far * F.abs("level")).select(
        "*", F.when(F.col("level") != 0, off / F.abs("level") * 100).alias("deviation_pct")
    )


def trading_gaps(prices: DataFrame) -> DataFrame:
    """Runs of market days within a ticker's listing on which it has no usable close.

    A ticker is listed from its first to its last usable close.  A market day
    is one on which at least half of the listed tickers trade.  Output: ``ticker,
    gap_start, gap_end, n_days`` (market days) and ``n_lost_months``, the months from
    start to end without any usable close.

    Tables of days hold one row per calendar day, so windows over them need no
    partitions.
    """
    usable = prices.where(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull() & is_finite("close"))
    trades = usable.select("ticker", day_of("trade_date").alias("day")).distinct()
    listings = trades.groupBy("ticker").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.collect_set(month_start("day")).alias("months")
    )
    listings = listings.checkpoint()
    begun = listings.groupBy(F.col("first_day").alias("day")).agg(F.count("*").alias("begun"))
    ended = listings.groupBy(F.col("last_day").alias("day")).agg(F.count("*").alias("ended"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = trades.groupBy("day").agg(F.count("*").alias("traded")).join(begun, "day", "left").join(ended, "day", "left")
    days = days.fillna(0).withColumn("listed", F.sum("begun").over(so_far) - F.sum("ended").over(so_far) + F.col("ended"))
    days = days.withColumn("open", F.col("traded") * 2 >= F.col("listed"))
    days = days.select("day", "open", F.sum(F.col("open").cast("long")).over(so_far).alias("number")).checkpoint()
    numbers = days.where("open").select("day", "number")

    # The market days traded, and the ones just outside the listing.
    traded = trades.join(numbers, "day").select("ticker", "number")
    before = listings.join(days, F.col("day") == F.col("first_day")).select("ticker", (F.col("number") - F.col("open").cast("long")).alias("number"))
    after = listings.join(days, F.col("day") == F.col("last_day")).select("ticker", (F.col("number") + 1).alias("number"))
    steps = traded.union(before).union(after).withColumn("earlier", F.lag("number").over(Window.partitionBy("ticker").orderBy("number")))
    gaps = steps.where("number > earlier + 1").select("ticker", (F.col("earlier") + 1).alias("a"), (F.col("number") - 1).alias("b"))
    gaps = gaps.join(numbers.toDF("gap_start", "a"), "a").join(numbers.toDF("gap_end", "b"), "b").join(listings.select("ticker", "months"), "ticker")
    first, last = month_start("gap_start"), month_start("gap_end")
    active = F.size(F.filter("months", lambda m: m.between(first, last)))
    return gaps.select(
        "ticker", "gap_start", "gap_end", (F.col("b") - F.col("a") + 1).alias("n_days"),
        (F.months_between(last, first).cast("long") + 1 - active).alias("n_lost_months"),
    )
