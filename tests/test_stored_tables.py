"""Named tables that outlive their session, and survive an interrupted rerun."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tessera.plans import files
from tessera.sources import sinks

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_a_second_session_finds_the_tables(spark, sf001):
    stored = [files.materialize_stage(spark, sf001), files.load_price_table(spark, sf001)]
    script = f"""
import sys
sys.path.insert(0, {REPO!r})
from pyspark.sql import SparkSession
from tessera.sources.sinks import named_table
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", {spark.conf.get("spark.sql.warehouse.dir")!r}).getOrCreate())
print([named_table(spark, name).count() for name in ("monthly_stocks", "stock_prices")])
print(spark.sql("SELECT count(*) AS n FROM tessera.stock_prices").first().n)
"""
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True).stdout.split("\n")
    counts = [t.count() for t in stored]
    assert out[:2] == [str(counts), str(counts[1])]


def test_an_interrupted_rerun_leaves_the_old_version(spark, tmp_out):
    old = sinks.replace_table(spark.range(5), "interrupted_check", f"{tmp_out}/t")
    with pytest.raises(Exception, match="stopped half way"):
        broken = spark.range(0, 9, 1, 3).select(F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error(F.lit("stopped half way"))).alias("id"))
        sinks.replace_table(broken, "interrupted_check", f"{tmp_out}/t")
    assert spark.table("tessera.interrupted_check").count() == old.count() == 5
    assert sinks.named_table(spark, "interrupted_check", f"{tmp_out}/t").count() == 5
    new = sinks.replace_table(spark.range(3).select("id", F.lit("x").alias("more")), "interrupted_check", f"{tmp_out}/t")
    assert new.columns == ["id", "more"] and spark.table("tessera.interrupted_check").count() == 3


def test_an_unknown_table_is_an_error(spark, tmp_out):
    with pytest.raises(FileNotFoundError, match="no complete version"):
        sinks.named_table(spark, "never_stored", f"{tmp_out}/none")
