"""Small tables built inside tests: price rows, benchmark rows and raw lines."""

from __future__ import annotations

import datetime as dt

from tessera.sources.tables import BENCHMARK_SCHEMA, LINES_SCHEMA, PRICE_TABLE_SCHEMA


def months(start: str, n: int) -> list[dt.date]:
    y, m = map(int, start.split("-"))
    out = []
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def price_rows(ticker: str, days, closes, adj=None) -> list[tuple]:
    adj = adj if adj is not None else closes
    rows = []
    for d, c, a in zip(days, closes, adj):
        ts = dt.datetime(d.year, d.month, d.day) if isinstance(d, dt.date) and not isinstance(d, dt.datetime) else d
        c = None if c is None else float(c)
        a = None if a is None else float(a)
        rows.append((ticker, ts, a, c, c, c, c, 1000))
    return rows


def prices_df(spark, rows):
    return spark.createDataFrame(rows, PRICE_TABLE_SCHEMA)


def bench_df(spark, code: str, days, values):
    rows = [(d, code, None if v is None else float(v)) for d, v in zip(days, values)]
    return spark.createDataFrame(rows, BENCHMARK_SCHEMA)


def lines_df(spark, files: dict[str, list[str]], modified: dict[str, dt.datetime] | None = None):
    """A line table from ``{file_path: [line, ...]}``, line numbers from 1."""
    modified = modified or {}
    rows = []
    for path, lines in files.items():
        when = modified.get(path, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
        rows.extend((path, when, i + 1, line) for i, line in enumerate(lines))
    return spark.createDataFrame(rows, LINES_SCHEMA)
