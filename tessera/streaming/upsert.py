"""Keyed upserts into Parquet tables partitioned by month.

Without a transactional table format, an upsert rewrites only the partitions
it touches: the stored rows of those partitions are merged with the updates,
the merged rows are written to a log folder inside the table, and the
partitions are replaced from there with dynamic partition overwrite.  Untouched
partitions are never read or written.

Replacing partitions is not atomic.  If it is interrupted, the complete new
partitions are still in the log, and the next upsert puts them in place before
it reads the table.  A table has one writer at a time.

Updates that add to stored values must not be applied twice.  Such an update
gets an id, of which an empty file in the log folder stays behind; when it is
sent again, after an interruption or by mistake, nothing happens.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.workspace import hadoop_path

# Spark skips folders with a leading underscore when it reads the table.
LOG_FOLDER = "_upserts"
_APPLIED = "_APPLIED"


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing has been written yet."""
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def replace_rows(stored: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key has no update, plus every update."""
    kept = stored.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates)


def _replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    # adaptive execution sizes the write tasks per partition value: small
    # months share a task and file, large ones are split over several
    (
        rows.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def finish_interrupted_upsert(spark: SparkSession, path: str, partition_col: str) -> None:
    """Put partitions in place that an interrupted upsert had logged in full."""
    folder, fs = hadoop_path(spark, f"{path}/{LOG_FOLDER}")
    for entry in fs.listStatus(folder) if fs.exists(folder) else ():
        log = entry.getPath().toString()
        applied = hadoop_path(spark, f"{log}/{_APPLIED}")[0]
        if fs.exists(hadoop_path(spark, f"{log}/_SUCCESS")[0]) and not fs.exists(applied):
            _replace_partitions(spark.read.parquet(log), path, partition_col)
            fs.create(applied).close()


def was_applied(spark: SparkSession, path: str, update_id: str) -> bool:
    """Whether the table at ``path`` already holds the update of this id."""
    folder, fs = hadoop_path(spark, f"{path}/{LOG_FOLDER}")
    logs = [entry.getPath() for entry in fs.listStatus(folder)] if fs.exists(folder) else []
    named = [log.toString() for log in logs if log.getName().partition(".")[2] == quote(update_id, safe="")]
    return any(fs.exists(hadoop_path(spark, f"{log}/{_APPLIED}")[0]) for log in named)


def upsert_partitions(
    updates: DataFrame,
    path: str,
    keys: list[str],
    partition_col: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    update_id: str | None = None,
) -> None:
    """Merge ``updates`` into the table at ``path`` by ``keys``, rewriting touched partitions only.

    ``merge(stored, updates)`` combines the stored rows of the touched
    partitions with the updates; by default an update replaces the stored row
    with the same key.  Replacing with absolute values is idempotent, so a
    micro-batch replayed after a failure leaves the same table.  Any other
    ``merge`` needs an ``update_id`` for that: an id is applied once.
    """
    spark = updates.sparkSession
    finish_interrupted_upsert(spark, path, partition_col)
    if update_id is not None and was_applied(spark, path, update_id):
        return
    current = read_table_or_none(spark, path)
    if current is None and update_id is None:
        _replace_partitions(updates, path, partition_col)
        return
    merged = updates
    if current is not None:
        touched = updates.select(partition_col).distinct()
        stored = current.join(touched, partition_col, "left_semi")
        merged = (merge or (lambda s, u: replace_rows(s, u, keys)))(stored, updates.select(*current.columns))
    log = f"{path}/{LOG_FOLDER}/{uuid.uuid4().hex}"
    if update_id is not None:
        log += f".{quote(update_id, safe='')}"
    merged.write.parquet(log)
    _replace_partitions(spark.read.schema(merged.schema).parquet(log), path, partition_col)
    made, fs = hadoop_path(spark, log)
    if update_id is None:
        fs.delete(made, True)
        return
    written = [entry.getPath() for entry in fs.listStatus(made)]
    fs.create(hadoop_path(spark, f"{log}/{_APPLIED}")[0]).close()
    for part in written:
        fs.delete(part, True)
