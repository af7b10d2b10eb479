"""Column types of a folder of CSV files, found from all of its values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import leading_date
from tessera.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from tessera.functions.text import split_fields, strip_bom, strip_ws, trimmed_fields
from tessera.sources.workspace import stored

KINDS = ("missing", "bigint", "double", "date", "timestamp", "string")

_NOT_A_NUMBER = r"(?i)^[+-]?(nan|inf)$"
_TIME_AFTER_DATE = r"^[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


def value_kind(text: Column) -> Column:
    """The first of :data:`KINDS` that trimmed text fits; null and the word ``null`` are missing."""
    is_date = leading_date(text).isNotNull()
    return (
        F.when(text.isNull() | (text == "") | (F.lower(text) == "null"), "missing")
        .when(text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), "bigint")
        .when(text.rlike(DECIMAL_PATTERN) | text.rlike(_NOT_A_NUMBER), "double")
        .when(is_date & (F.length(text) == 10), "date")
        .when(is_date & F.substring(text, 11, 1 << 30).rlike(_TIME_AFTER_DATE), "timestamp")
        .otherwise("string")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """One row per column name of a line table's files: ``column_name, inferred_type, n_<kind>...``.

    Line 1 of each file names its columns; fields of later lines that are not
    blank belong to them by position.  A column with one kind of value has that
    type; whole and decimal numbers together are ``double``, dates and
    timestamps ``timestamp``, and everything else is ``string``.
    """
    names = F.transform(split_fields(strip_bom(strip_ws("line"))), lambda n: strip_ws(n))
    headers = stored(lines.where(F.col("line_no") == 1).select("file_path", names.alias("names")), "file_headers")
    body = lines.where((F.col("line_no") > 1) & (strip_ws("line") != "")).select("file_path", trimmed_fields("line").alias("fields"))
    values = body.join(headers, "file_path").select("fields", F.posexplode("names").alias("pos", "column_name"))
    kinds = values.select("column_name", F.get("fields", F.col("pos")).alias("text")).select(
        "column_name", value_kind(F.col("text")).alias("kind")
    )
    # A column without any value still gets its row.
    named = headers.select(F.explode("names").alias("column_name"), F.lit(None).cast("string").alias("kind"))
    counts = kinds.unionByName(named).groupBy("column_name").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS]
    )

    def only(*found: str) -> Column:
        """True if all values are of the kinds ``found``."""
        return F.greatest(F.lit(0), *[f"n_{kind}" for kind in KINDS[1:] if kind not in found]) == 0

    inferred = (
        F.when(only(), "string")
        .when(only("bigint"), "bigint")
        .when(only("bigint", "double"), "double")
        .when(only("date"), "date")
        .when(only("date", "timestamp"), "timestamp")
        .otherwise("string")
    )
    return counts.select("column_name", inferred.alias("inferred_type"), *[f"n_{kind}" for kind in KINDS])
