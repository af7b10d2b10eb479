"""Pooled quantiles and interquartile trimming.

Exact discrete quantiles are computed without gathering the values in one
task: values are counted per distinct value, range-partitioned, and each
value's cumulative count is its partition's offset plus a running sum inside
the partition.  Only one row per partition (the partition totals) and one
result row ever meet in a single task.  The range partitions are checkpointed,
so offsets and running sums always see the same ones.

Approximate quantiles use Spark's mergeable Greenwald-Khanna sketch
(``percentile_approx``), one partial sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.workspace import checkpoint_root

QUARTILES = (0.25, 0.75)
IQR_FACTOR = 1.5
# Relative rank error of the approximate quartiles (accuracy = 1 / error).
APPROX_RANK_ERROR = 0.01


def _partition_count(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    return max(int(conf.get("spark.sql.shuffle.partitions")), 1)


def discrete_quantiles(
    df: DataFrame,
    col: str,
    probs: tuple[float, ...] = QUARTILES,
    names: tuple[str, ...] = ("q1", "q3"),
    partitions: int | None = None,
) -> DataFrame:
    """Exact discrete quantiles of ``col`` over all rows, as one row.

    For each probability ``p`` the result is the smallest value ``v`` with at
    least ``p`` of all values at or below it (repeats count), which is
    ``percentile_disc``'s definition.  Null values are ignored; the result is
    null when there are none.
    """
    parts = partitions or _partition_count(df)
    counts = (
        df.select(F.col(col).alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # Range bounds are sampled, so both readers must see the same partitions, also after a lost executor.
    checkpoint_root(df.sparkSession)
    ranged = counts.repartitionByRange(parts, "v").checkpoint().select("v", "c", F.spark_partition_id().alias("pid"))
    totals = ranged.groupBy("pid").agg(F.sum("c").alias("tot"))
    before = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "pid",
        F.coalesce(F.sum("tot").over(before), F.lit(0)).alias("off"),
        F.sum("tot").over(Window.partitionBy()).alias("n"),
    )
    running = Window.partitionBy("pid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = ranged.select("pid", "v", F.sum("c").over(running).alias("run")).join(
        F.broadcast(offsets), "pid", "inner"
    )
    cum = F.col("off") + F.col("run")
    return cumulative.agg(
        *[
            F.min(F.when(cum.cast("double") >= F.lit(float(p)) * F.col("n").cast("double"), F.col("v"))).alias(name)
            for p, name in zip(probs, names)
        ]
    )


def approx_quantiles(
    df: DataFrame,
    col: str,
    probs: tuple[float, ...] = QUARTILES,
    names: tuple[str, ...] = ("q1", "q3"),
    rank_error: float = APPROX_RANK_ERROR,
) -> DataFrame:
    """Approximate quantiles of ``col`` within ``rank_error x N`` ranks, as one row."""
    accuracy = max(int(round(1.0 / rank_error)), 1)
    q = F.percentile_approx(F.col(col), list(probs), accuracy)
    row = df.agg(q.alias("_q"))
    return row.select(*[F.col("_q").getItem(i).alias(name) for i, name in enumerate(names)])


def quartiles(df: DataFrame, col: str, exact: bool = True) -> DataFrame:
    """One row ``q1, q3, iqr`` of the pooled values of ``col``."""
    qs = discrete_quantiles(df, col) if exact else approx_quantiles(df, col)
    return qs.select("q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))


def iqr_fences(df: DataFrame, col: str, k: float = IQR_FACTOR, exact: bool = True) -> DataFrame:
    """One row ``lo, hi`` with ``lo = q1 - k iqr`` and ``hi = q3 + k iqr``."""
    q = quartiles(df, col, exact)
    return q.select(
        (F.col("q1") - F.lit(k) * F.col("iqr")).alias("lo"),
        (F.col("q3") + F.lit(k) * F.col("iqr")).alias("hi"),
    )


def trim_outside_fences(df: DataFrame, col: str, k: float = IQR_FACTOR, exact: bool = True) -> DataFrame:
    """Rows whose ``col`` lies within the pooled IQR fences, ends included.

    The fences are one row, broadcast to every task; outliers are dropped, not
    clipped.
    """
    fences = iqr_fences(df, col, k, exact)
    return (
        df.crossJoin(F.broadcast(fences))
        .where(F.col(col).between(F.col("lo"), F.col("hi")))
        .drop("lo", "hi")
    )
