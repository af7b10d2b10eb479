"""Benchmark passages inside documents, by SimHash fingerprints of item-sized windows.

All of it is DataFrame and SQL functions.  A window has as many words as a
benchmark item.  Only windows that begin with a shingle of some item of their
length are looked at: sliding any other window on to its first shared shingle
loses no shared shingle and may gain some.  The fingerprints of windows and
items are compared through blocks: fingerprints that differ by up to 15 bits
differ by at most one bit in at least one of eight blocks, so items are entered
under every block value within one bit and windows under their own.  Both are
entered together with a shingle, a window's first and each of an item's, so only
pairs that share one meet, however large the benchmark is.  Pairs that meet are
confirmed on their weighted shingles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.workspace import stored

BITS = 64
BLOCKS = 8
BLOCK_BITS = BITS // BLOCKS
# Pairs that meet are confirmed up to this many differing bits.  Where a ninth of the
# words differ, which is the most at a similarity of 0.8, about 10 bits do, and
# more than 24 in less than one pair of a million; unrelated texts differ by 32.
FARTHEST = 24
# Benchmark shingles that are sent to all executors at once, about 10 MB; a
# larger benchmark is looked for in several passes over the documents.
SHINGLES_AT_ONCE = 500_000


def word_hashes(text: str) -> Column:
    """Hashes of the lower-case runs of letters and digits of a text column."""
    words = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingle_hashes(words: str, size: int) -> Column:
    """The hash of every run of ``size`` elements of an array column; none if there are fewer."""
    last = F.size(words) - size + 1
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(1)) - 1),
        lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(size)]),
    )
    return F.when(last > 0, runs).otherwise(F.array().cast("array<bigint>"))


def shingles_or_whole(words: str, size: int) -> Column:
    """Like ``shingle_hashes``, but an array of fewer elements is one shingle as a whole."""
    # The hash of an array is that of its elements as separate arguments.
    return F.when(F.size(words) < size, F.array(F.xxhash64(words))).otherwise(shingle_hashes(words, size))


def shingle_places(texts: DataFrame, size: int) -> DataFrame:
    """One row per shingle of each text, the same hashes as ``shingle_hashes`` gives.

    Shingles are hashed after words have become rows, in generated code, which
    functions on array elements don't get.
    """
    words = [F.get(F.col("hashes"), F.col("first_word") + k) for k in range(size)]
    return (
        texts.select("id", "hashes", F.posexplode("hashes").alias("first_word", "word"))
        .where(F.col("first_word") + size <= F.size("hashes"))
        .select("id", "hashes", "first_word", F.xxhash64(*words).alias("shingle"))
    )


def simhash(features: str) -> Column:
    """The 64-bit SimHash of an array of hashes; repeated features weigh more."""

    def bit(b: Column) -> Column:
        votes = F.aggregate(
            F.col(features),
            F.lit(0),
            lambda total, h: total + F.call_function("getbit", h, b) * 2 - 1,
        )
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).otherwise(F.lit(0).cast("bigint"))

    return F.aggregate(
        F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), bit), F.lit(0).cast("bigint"), lambda x, y: x.bitwiseOR(y)
    )


def blocks_of(fingerprint: str, flips: bool) -> Column:
    """Block number and value of each block; with ``flips`` also every value one bit away."""
    values = []
    for k in range(BLOCKS):
        own = F.shiftrightunsigned(F.col(fingerprint), k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
        near = [own, *(own.bitwiseXOR(F.lit(1 << j)) for j in range(BLOCK_BITS))] if flips else [own]
        values += [(v + F.lit(k << BLOCK_BITS)).cast("int") for v in near]
    return F.array(*values)


def weighted_similarity(a: str, b: str) -> Column:
    """Shared over total weight of two shingle arrays, where a shingle weighs as often as it occurs."""

    def times(array: str, x: Column) -> Column:
        return F.size(F.filter(F.col(array), lambda y: y == x))

    shared = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(times(a, x), times(b, x))
    )
    return shared / (F.size(a) + F.size(b) - shared)


def contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Find where documents hold a benchmark item, whole or slightly changed.

    Returns one row per document and item found: ``id``, ``item_id``,
    ``first_word`` (from 0, of the best window, the earliest of equals),
    ``n_words`` and ``similarity``.  Documents without a passage have no row.

    Words are runs of letters and digits in lower case.  An item with fewer than
    ``shingle_words`` words is one shingle, found where all its words stand in a
    row; leave items out of ``benchmark`` that are too common to tell anything.
    A null or empty text on either side matches nothing, nor does a row with a null id.
    Equal items each get a row, as does each of several rows of one document id,
    merged by that id.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), word_hashes(item_text_col).alias("hashes")).where(
        F.col("item_id").isNotNull() & (F.size("hashes") > 0)
    )
    items = stored(
        items.select("item_id", F.size("hashes").alias("n_words"), "hashes", shingles_or_whole("hashes", shingle_words).alias("shingles")),
        "benchmark_items",
    )
    starts = stored(items.select("n_words", F.explode("shingles").alias("shingle")).distinct(), "benchmark_shingles")

    texts = docs.select(F.col(id_col).alias("id"), word_hashes(text_col).alias("hashes")).where("id is not null")
    short = [row.n_words for row in items.where(F.col("n_words") < shingle_words).select("n_words").distinct().collect()]
    places = reduce(DataFrame.union, [shingle_places(texts, size) for size in (shingle_words, *short)])
    blocks = -(-starts.count() // SHINGLES_AT_ONCE) or 1
    found = [
        places.join(F.broadcast(starts.where(F.pmod(F.xxhash64("shingle"), F.lit(blocks)) == block)), "shingle").select(
            "id", "first_word", "n_words", F.slice("hashes", F.col("first_word") + 1, F.col("n_words")).alias("hashes")
        )
        for block in range(blocks)
    ]
    windows = stored(reduce(DataFrame.union, found).withColumn("window", F.xxhash64("hashes", "n_words")), "windows")
    # The same passage may stand in very many documents; it is fingerprinted once.
    passages = windows.groupBy("window").agg(F.first("n_words").alias("n_words"), F.first("hashes").alias("hashes"))
    passages = stored(
        passages.select("window", "n_words", simhash("hashes").alias("print"), shingles_or_whole("hashes", shingle_words).alias("shingles")),
        "passages",
    )
    prints = items.select(
        "item_id", "n_words", simhash("hashes").alias("item_print"), F.explode(F.array_distinct("shingles")).alias("shingle")
    )

    def entries(fingerprint: str, flips: bool) -> Column:
        return F.explode(F.transform(blocks_of(fingerprint, flips), lambda b: F.xxhash64("shingle", "n_words", b))).alias("entry")

    near = (
        passages.withColumn("shingle", F.get("shingles", F.lit(0)))
        .select("window", "print", entries("print", False))
        .join(prints.select("item_id", "item_print", entries("item_print", True)), "entry")
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= FARTHEST)
        .select("window", "item_id")
        .distinct()
    )
    alike = (
        near.join(passages.select("window", "shingles"), "window")
        .join(items.select("item_id", F.col("shingles").alias("item_shingles")), "item_id")
        .select("window", "item_id", weighted_similarity("shingles", "item_shingles").alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    return (
        windows.select("id", "first_word", "n_words", "window")
        .join(alike, "window")
        .groupBy("id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("place"), "n_words")).alias("best"))
        .select(
            "id",
            "item_id",
            (-F.col("best.place")).alias("first_word"),
            F.col("best.n_words").alias("n_words"),
            F.col("best.similarity").alias("similarity"),
        )
    )
