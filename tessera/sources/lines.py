"""Folders of raw text files as line tables.

Every raw-file job in this package works on a *line table*: one row per
physical line with ``file_path``, ``file_modified``, ``line_no`` (1-based) and
``line`` (without its ``\\n``).  :func:`read_line_folder` builds that table
from a folder of files; landing systems that already deliver lines with file
metadata (as Parquet) are read directly with ``spark.read.parquet``.

Keeping the parsers on line tables means a single Spark plan reads thousands
of small files in shared tasks instead of one scan per file, and header
handling is a join on ``file_path`` rather than per-file driver logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import file_name
from tessera.sources.workspace import stored


def read_line_folder(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read every text file under ``path`` as a line table.

    Large files are read in splits by several tasks.  A split doesn't know how
    many lines come before it, so the lines are stored once with their split and
    their order in it, the lines of each split are counted, and the counts of
    a file's earlier splits are added to its line numbers.

    Lines end at ``\\n`` alone: a trailing ``\\r`` stays part of its line, a final
    ``\\n`` starts no other line, and an empty file has no lines.  A byte-order
    mark at the start of a file may be dropped.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    split = ["file_path", "split_start"]
    lines = stored(
        reader.text(path).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("file_modified"),
            F.col("_metadata.file_block_start").alias("split_start"),
            # Rises within a split, whose lines one task reads in their order.
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line"),
        ),
        "split_lines",
    )
    sizes = lines.groupBy(*split).agg(F.min("row").alias("first_row"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offset = (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_row") + 1).alias("offset")
    offsets = stored(sizes.select(*split, offset), "split_offsets")
    return lines.join(offsets, split).select(
        "file_path", "file_modified", (F.col("row") + F.col("offset")).alias("line_no"), "line"
    )


def lines_of_file(lines: DataFrame, name: str) -> DataFrame:
    """Lines of the file(s) called ``name`` (decoded file name)."""
    return lines.where(file_name("file_path") == F.lit(name))


def lines_except_file(lines: DataFrame, name: str) -> DataFrame:
    """Lines of every file except the one(s) called ``name``."""
    return lines.where(file_name("file_path") != F.lit(name))


def lines_with_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose decoded name starts with ``prefix``."""
    return lines.where(file_name("file_path").startswith(prefix))
