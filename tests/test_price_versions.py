"""The table of price versions against a replay of all files, whole and in batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.revisions import VALUES
from tessera.plans import files


def replayed(rows):
    """Apply the files one by one and note what each changes."""
    times, days = {}, {}
    for r in rows:
        times[r.file_path] = max(r.file_modified, times.get(r.file_path, r.file_modified))
    for r in sorted(rows, key=lambda r: r.line_no):
        if r.ticker is not None and r.trade_date is not None:
            days[r.file_path, r.ticker, r.trade_date] = tuple(r[c] for c in VALUES)
    versions = {}
    for (path, *key), values in sorted(days.items(), key=lambda d: (times[d[0][0]], d[0][0])):
        held = versions.setdefault(tuple(key), [])
        if not held or held[-1][0] != values:
            held.append((values, path, times[path]))
    return {
        (*key, *values, path, start, held[i + 1][2] if i + 1 < len(held) else None)
        for key, held in versions.items()
        for i, (values, path, start) in enumerate(held)
    }


def test_versions_match_a_replay_in_any_batches(spark, sf001, tmp_out):
    rows = files._delivered(spark, sf001)
    expected = replayed(rows.collect())
    whole = files.price_versions(spark, sf001, f"{tmp_out}/whole")
    found = [tuple(r) for r in whole.collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert any(row[-1] is not None for row in found)
    middle = rows.select(F.percentile_approx(F.unix_timestamp("file_modified"), 0.5)).first()[0]
    late = F.unix_timestamp("file_modified") > middle
    for batch in (rows.where(~late), rows.where(late), rows.where(late)):
        files.extend_versions(batch, f"{tmp_out}/parts")
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_out}/parts").select(whole.columns).collect()} == expected
