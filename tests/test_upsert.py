"""Upserts into partitioned tables, interrupted ones included."""

from __future__ import annotations

import os

import pytest

from tessera.streaming import upsert
from tessera.streaming.jobs import refresh_monthly_stocks

COLUMNS = "ticker string, value int, month string"


def _rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("ticker", "value", "month").collect())


def test_interrupted_upsert_is_finished_by_the_next(spark, tmp_out, monkeypatch):
    path = f"{tmp_out}/table"

    def put(*rows):
        upsert.upsert_partitions(spark.createDataFrame(list(rows), COLUMNS), path, ["ticker", "month"], "month")

    put(("A", 1, "2000-01"), ("B", 2, "2000-01"), ("A", 3, "2000-02"))
    put(("A", 4, "2000-01"))
    assert _rows(spark, path) == [("A", 3, "2000-02"), ("A", 4, "2000-01"), ("B", 2, "2000-01")]
    assert os.listdir(f"{path}/{upsert.LOG_FOLDER}") in ([], [".crc"])

    replace = upsert._replace_partitions

    def stop_halfway(rows, where, partition_col):
        # the month's old rows are gone and the new ones have not arrived
        replace(rows.where("ticker = 'none'").unionByName(spark.createDataFrame([("X", 0, "2000-01")], COLUMNS)), where, partition_col)
        raise RuntimeError("stopped")

    monkeypatch.setattr(upsert, "_replace_partitions", stop_halfway)
    with pytest.raises(RuntimeError):
        put(("A", 5, "2000-01"))
    assert ("B", 2, "2000-01") not in _rows(spark, path)

    monkeypatch.setattr(upsert, "_replace_partitions", replace)
    put(("C", 6, "2000-02"))
    expected = [("A", 3, "2000-02"), ("A", 5, "2000-01"), ("B", 2, "2000-01"), ("C", 6, "2000-02")]
    assert _rows(spark, path) == expected
    put(("C", 7, "2000-01"))
    put(("A", 8, "2000-01"))
    assert ("A", 8, "2000-01") in _rows(spark, path) and ("C", 7, "2000-01") in _rows(spark, path)


def test_a_named_increment_counts_once(spark, tmp_out, monkeypatch):
    table = f"{tmp_out}/means"

    def send(name, *closes):
        rows = spark.createDataFrame([("A", f"2000-01-{d:02}", float(c)) for d, c in enumerate(closes, 3)], "ticker string, day string, close double")
        found = refresh_monthly_stocks(rows.selectExpr("ticker", "to_date(day) as trade_date", "close"), table, name)
        return [(r.close_count, r.monthly_avg_close) for r in found.collect()]

    assert send("day/1", 10, 20) == [(2, 15.0)]
    assert send("day/1", 10, 20) == [(2, 15.0)]
    assert send("day/1.b", 30) == [(3, 20.0)]

    # An increment that is interrupted while its partitions are replaced is sent again.
    replace = upsert._replace_partitions

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(upsert, "_replace_partitions", stop)
    with pytest.raises(RuntimeError):
        send("day/2", 60)
    monkeypatch.setattr(upsert, "_replace_partitions", replace)
    assert send("day/2", 60) == [(4, 30.0)]
    assert send("day/2", 60) == send("day/1", 10, 20) == [(4, 30.0)]
    assert send(None, 30) == [(5, 30.0)]
