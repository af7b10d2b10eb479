"""Writers and stage re-readers.

Writers replace earlier output (``mode("overwrite")``), which removes the old
files of that output folder first.  Single-file CSV output is opt-in because
``coalesce(1)`` funnels the last stage through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tessera.functions.numbers import fixed6, is_finite
from tessera.sources.workspace import hadoop_path, lasting_dir

DATABASE = "tessera"
VERSION = "version-"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header into ``path``, replacing earlier output.

    Doubles are written in Java's shortest round-trip form, so they read back
    unchanged.  With ``single_file`` exactly one data file is written, in the
    frame's order.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every part file of a CSV output folder, all columns as text.

    Reading the folder (not a single part) picks up every part file; Spark's
    own ``_SUCCESS`` marker is skipped.  Fails when the folder is missing or
    holds no data file.
    """
    try:
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
        columns = df.columns
    except AnalysisException as err:
        raise FileNotFoundError(f"stage output {path} is missing or holds no part file") from err
    if not columns:
        raise FileNotFoundError(f"stage output {path} holds no part file")
    return df


def read_returns_stage(spark: SparkSession, path: str) -> DataFrame:
    """Re-read a returns output folder: ``month`` text and ``monthly_return_pct`` double.

    Text that is not a finite number gives null.
    """
    raw = read_csv_text(spark, path)
    value = F.col("monthly_return_pct").try_cast("double")
    return raw.select("month", F.when(is_finite(value), value).alias("monthly_return_pct"))


def tsv_lines(correlations: DataFrame) -> DataFrame:
    """``ticker TAB n TAB r`` text lines, r in fixed point with six decimals, ordered by ticker."""
    line = F.concat_ws(
        "\t",
        F.col("ticker"),
        F.col("months_correlated").cast("string"),
        fixed6("pearson_correlation"),
    )
    return correlations.orderBy("ticker").select(line.alias("line"))


def write_tsv(correlations: DataFrame, path: str) -> None:
    """Write headerless ``ticker TAB n TAB r`` lines into ``path``, removing earlier output.

    The global sort range-partitions by ticker, so part files concatenate in
    ticker order without funnelling through one task.
    """
    tsv_lines(correlations).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of an output folder: one ``line`` row per line."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def ensure_database(spark: SparkSession, database: str = DATABASE, location: str | None = None) -> None:
    """Create the database if absent, by default in a folder of the warehouse."""
    where = location or lasting_dir(spark, f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{where}'")


def _versions(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The highest version number under a table's folder, and its latest complete version."""
    folder, fs = hadoop_path(spark, path)
    names = sorted(entry.getPath().getName() for entry in (fs.listStatus(folder) if fs.exists(folder) else ()))
    names = [name for name in names if name.startswith(VERSION)]
    complete = [name for name in names if fs.exists(hadoop_path(spark, f"{path}/{name}/_SUCCESS")[0])]
    return int(names[-1].removeprefix(VERSION)) if names else 0, f"{path}/{complete[-1]}" if complete else None


def _table_folder(spark: SparkSession, name: str, path: str | None, database: str) -> str:
    return path or lasting_dir(spark, f"{database}.db/{name}")


def _point_to(spark: SparkSession, full: str, version: str) -> DataFrame:
    """Make the catalog's table ``full`` read one version."""
    schema = spark.read.parquet(version).schema
    if spark.catalog.tableExists(full):
        if spark.table(full).schema == schema:
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{version}'")
            spark.catalog.refreshTable(full)
            return spark.table(full)
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(full, path=version, source="parquet", schema=schema)
    return spark.table(full)


def replace_table(df: DataFrame, name: str, path: str | None = None, database: str = DATABASE) -> DataFrame:
    """Store ``df`` as the named table ``database.name``, replacing any earlier version.

    Rows go to a new version folder under ``path`` (by default in the
    warehouse), and the name is pointed there once they are complete.  So
    readers always find a whole table, and an interrupted write leaves the
    earlier one in place.  Earlier versions stay on disk for readers that still
    use them.  A table has one writer at a time.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    folder = _table_folder(spark, name, path, database)
    version = f"{folder}/{VERSION}{_versions(spark, folder)[0] + 1:06d}"
    df.write.parquet(version)
    return _point_to(spark, f"{database}.{name}", version)


def named_table(spark: SparkSession, name: str, path: str | None = None, database: str = DATABASE) -> DataFrame:
    """The latest complete version of a stored table, also in a session whose catalog doesn't know it yet."""
    folder = _table_folder(spark, name, path, database)
    latest = _versions(spark, folder)[1]
    if latest is None:
        raise FileNotFoundError(f"no complete version of table {database}.{name} under {folder}")
    ensure_database(spark, database)
    return _point_to(spark, f"{database}.{name}", latest)
