"""Shards by weighted rendezvous hashing: each record goes to the shard that bids most for its key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, with the highest bid for ``key``.

    A shard's bid depends only on the key, the shard's number and its weight:
    with u even in (0, 1), it is weight / -ln(u).  Shards get keys in
    proportion to their weights; a further shard takes keys only to itself,
    and one that is removed gives up only its own.  A null key counts as a key.
    """
    if not weights or any(not (w > 0 and math.isfinite(w)) for w in weights):
        raise ValueError("every shard needs a positive, finite weight")
    bids = []
    for shard, weight in enumerate(weights):
        draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        even = (draw.cast("double") + 0.5) / float(1 << 53)
        bids.append(F.struct((F.lit(float(weight)) / -F.log(even)).alias("bid"), F.lit(-shard).alias("place")))
    best = F.greatest(*bids) if len(bids) > 1 else bids[0]
    return -best["place"]


def assign_shards(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    weights: Sequence[float] = (1.0,) * 8,
    new_weight: float = 1.0,
    groups: int = 1024,
) -> DataFrame:
    """Deal documents to weighted shards by their id and number them within each shard.

    Returns ``id``, ``size`` (UTF-8 bytes of the text, null as none, plus 1),
    ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``, the shard after one more of ``new_weight`` joins.

    Slots follow ``groups`` hash groups of the ids and the ids within them, so
    a shard is numbered by many tasks at once; raise ``groups`` with the table
    to keep a group within a task's memory.  Rows with a null id form a group
    of their own in one shard, and rows that repeat an id get slots of their
    own.  A null text has a null checksum.
    """
    key = F.col(id_col)
    rows = docs.select(
        key.alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.col(text_col), "UTF-8")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, new_weight]).alias("grown_shard"),
        F.pmod(F.xxhash64(key), F.lit(groups)).cast("int").alias("part"),
    )
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    within = Window.partitionBy("shard", "part").orderBy("id", "text_crc32")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "part"])
        .select("id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"), "grown_shard")
    )
