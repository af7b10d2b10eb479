"""Connected components of a link table, by alternating star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component`` for every node that has a link to
    another.  Each pass hangs the larger neighbours of every node on its
    smallest neighbour, then joins each node's smaller neighbours with the
    smallest of them; paths shorten by a constant factor per pass, and the
    table never grows.  Links with a null end, and from a node to itself, count
    for nothing.
    """
    down = stored(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("a is not null and b is not null and hi > lo")
        .distinct(),
        "links",
    )
    before = None
    while (now := _state(down)) != before:
        before = now
        both = down.select("hi", "lo").union(down.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("top"))
        large = (
            both.where("other > node")
            .join(least, "node")
            .select(F.col("other").alias("hi"), F.least("node", "top").alias("lo"))
            .distinct()
        )
        tops = large.groupBy("hi").agg(F.min("lo").alias("top"))
        small = large.join(tops, "hi").select("hi", "lo", "top")
        down = stored(
            small.select("hi", F.col("top").alias("lo"))
            .union(small.where("lo > top").select("lo", "top"))
            .distinct(),
            "links",
        )
    return down.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        down.select("lo", "lo").distinct()
    )


def _state(links: DataFrame) -> tuple:
    """Values that change whenever the links do."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.xxhash64("lo", "hi") % 1000003)).first()
    return tuple(row)
