"""Compare a Spark result with a DuckDB reference query over the same tables.

Rows are compared as multisets; doubles are compared after rounding to a
number of significant digits, so engines that sum in different orders agree.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("daily_prices", "price_lines", "feed_lines", "home_price_index")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return x == y


def _sort_key(row):
    return tuple((0, round(v, 4)) if isinstance(v, float) else (1, str(v)) for v in row)


def compare(spark_rows, ddb_rows, digits: int = 9, rel: float = 2e-8) -> tuple[bool, str]:
    """Multiset comparison: exact after rounding, then leftovers paired in order within ``rel``."""
    a, b = normalize(spark_rows, digits), normalize(ddb_rows, digits)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    rest_a = sorted((a - b).elements(), key=_sort_key)
    rest_b = sorted((b - a).elements(), key=_sort_key)
    if len(rest_a) == len(rest_b) and all(
        len(x) == len(y) and all(_close(u, v, rel) for u, v in zip(x, y)) for x, y in zip(rest_a, rest_b)
    ):
        return True, f"{sum(a.values())} rows match ({len(rest_a)} within {rel})"
    return False, (
        f"spark={sum(a.values())} duckdb={sum(b.values())} only_spark={rest_a[:5]} only_duckdb={rest_b[:5]}"
    )
