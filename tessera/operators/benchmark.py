"""Operators on monthly benchmark series (``observation_date, series_code, value``).

A benchmark has one value per month and series, so its size is bounded by the
calendar, not by the price panel; jobs still check its size before
broadcasting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import month_start, month_text
from tessera.functions.numbers import safe_ratio

DEFAULT_CODE = "RHPI_NSA"
ADJUSTED_CODE = "RHPI_SA"
BASE_MONTH = "2000-01"


def monthly_values(
    observations: DataFrame,
    date_col: str = "observation_date",
    value_col: str = "value",
    keys: tuple[str, ...] = ("series_code",),
) -> DataFrame:
    """One value per series and month: the latest observation wins, ties by the highest value.

    Null values are ignored, so a month holding only nulls has no row.
    Output: ``*keys, month (date), value``.
    """
    latest = F.max(F.struct(F.col(date_col).alias("d"), F.col(value_col).alias("v")))
    return (
        observations.where(F.col(value_col).isNotNull() & F.col(date_col).isNotNull())
        .groupBy(*keys, month_start(date_col).alias("month"))
        .agg(latest.alias("_latest"))
        .select(*keys, "month", F.col("_latest.v").alias("value"))
    )


def series_months(index: DataFrame, code: str) -> DataFrame:
    """``(month (date), value)`` of one benchmark series, one row per month."""
    return monthly_values(index.where(F.col("series_code") == code)).select("month", "value")


def benchmark_per_month(index: DataFrame) -> DataFrame:
    """Every series reduced to one value per month: ``series_code, month, value``."""
    return monthly_values(index).select("series_code", month_text("month").alias("month"), "value")


def require_base(monthly: DataFrame, base_month: str = BASE_MONTH, keys: tuple[str, ...] = ()) -> DataFrame:
    """The base month's value per key, failing the job when a key lacks a usable one.

    ``monthly`` has ``*keys, month (date), value``.  The check is a filter
    with ``raise_error``, which runs even if nobody reads the value: an absent,
    null or zero base stops the job instead of silently emptying every result
    rebased on it.  With no keys the result has exactly one row, built with a
    global aggregate, so an absent month still produces a row to check.
    """
    at_base = F.when(F.col("month") == F.to_date(F.lit(f"{base_month}-01")), F.col("value"))
    if keys:
        bases = monthly.groupBy(*keys).agg(F.max(at_base).alias("base_value"))
    else:
        bases = monthly.agg(F.max(at_base).alias("base_value"))
    usable = F.when(
        F.col("base_value").isNull() | (F.col("base_value") == 0),
        F.raise_error(F.lit(f"base month {base_month} has no usable value")).cast("boolean"),
    ).otherwise(F.lit(True))
    return bases.where(usable).select(*keys, F.col("base_value").cast("double").alias("base_value"))


def lookup_base_value(index: DataFrame, code: str = ADJUSTED_CODE, base_month: str = BASE_MONTH) -> DataFrame:
    """One row ``series_code, base_month, base_value``; fails when the base is absent or 0."""
    base = require_base(series_months(index, code), base_month)
    return base.select(F.lit(code).alias("series_code"), F.lit(base_month).alias("base_month"), "base_value")


def rebase_monthly(monthly: DataFrame, base_month: str = BASE_MONTH, level: float = 100.0,
                   keys: tuple[str, ...] = (), expected: DataFrame | None = None) -> DataFrame:
    """Attach ``rebased = value / base value x level`` to monthly rows; fails on a bad base.

    ``expected`` names keys that must have a base even if they have no monthly row.
    """
    base = require_base(monthly if expected is None else expected.join(monthly, list(keys), "left"), base_month, keys)
    joined = monthly.join(F.broadcast(base), list(keys), "inner") if keys else monthly.crossJoin(F.broadcast(base))
    return joined.withColumn("rebased", safe_ratio("value", "base_value") * F.lit(level)).drop("base_value")


def rebase_index(index: DataFrame, base_month: str = BASE_MONTH, level: float = 100.0) -> DataFrame:
    """Every series rebased so its base month is ``level``: ``series_code, month, value, rebased_index``.

    The per-series base table has one row per series code (a handful), which
    is what gets broadcast.
    """
    monthly = monthly_values(index)
    rebased = rebase_monthly(
        monthly, base_month, level, keys=("series_code",), expected=index.select("series_code").distinct()
    )
    return rebased.select(
        "series_code", month_text("month").alias("month"), "value", F.col("rebased").alias("rebased_index")
    )


def gap_check(index: DataFrame) -> DataFrame:
    """Problems of each series between its first and last month, one row per problem.

    ``missing``: a month without rows; ``null_value``: a month whose rows all
    have a null value; ``multiple``: a month with two or more rows, repeats
    included.  ``n_rows`` is the month's row count.  The check reports and
    never stops the run.
    """
    per_month = index.groupBy("series_code", month_start("observation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
    )
    spans = per_month.groupBy("series_code").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = spans.select(
        "series_code", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    full = calendar.join(per_month, ["series_code", "month"], "left").select(
        "series_code",
        "month",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
    )
    kinds = F.filter(
        F.array(
            F.when(F.col("n_rows") == 0, F.lit("missing")),
            F.when((F.col("n_rows") > 0) & (F.col("n_values") == 0), F.lit("null_value")),
            F.when(F.col("n_rows") >= 2, F.lit("multiple")),
        ),
        lambda k: k.isNotNull(),
    )
    return full.select(
        "series_code",
        month_text("month").alias("month"),
        F.explode(kinds).alias("kind"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )
