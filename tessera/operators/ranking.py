"""Global positions and ranks without funnelling a table through one task.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves
every row into a single task.  Here rows are range-partitioned by the sort
order instead; each partition numbers its rows locally, and a partition's
offset is the row count of all earlier partitions, computed from one count
per partition.  The range-partitioned rows are checkpointed once, so the
counts and the local numbers read the same partitions: re-sampling the range
bounds in a second branch could otherwise split the rows differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.workspace import checkpoint_root


def _partition_count(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def row_positions(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` should be total (end with a unique key) for the positions to be
    deterministic.
    """
    parts = partitions or _partition_count(df)
    cols = df.columns
    checkpoint_root(df.sparkSession)
    stored = df.repartitionByRange(parts, *order).checkpoint(eager=True)
    ranged = stored.select(*cols, F.spark_partition_id().alias("_pid"))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = ranged.select(*cols, "_pid", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)).alias("_local"))
    return local.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_offset") + F.col("_local")).cast("int").alias(name)
    )


def competition_rank(df: DataFrame, value_col: str, key_col: str, name: str = "rank",
                     descending: bool = True) -> DataFrame:
    """Add ``name`` = 1 + the number of rows with a strictly better non-null ``value_col``.

    Rows with a null value get a null rank.  Ties share the rank of their
    first position, as SQL's ``rank()`` does.
    """
    value = F.col(value_col)
    order = [value.desc_nulls_last() if descending else value.asc_nulls_last(), F.col(key_col).asc()]
    positioned = row_positions(df, order, "_position")
    first = positioned.where(value.isNotNull()).groupBy(value_col).agg(F.min("_position").alias("_first"))
    return positioned.join(first, value_col, "left").select(
        *df.columns, F.col("_first").cast("int").alias(name)
    )
