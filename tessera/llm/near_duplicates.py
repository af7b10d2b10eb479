"""Near-duplicate documents: b-bit MinHash sketches, band candidates, exact confirmation.

Each text becomes its set of word shingles.  Of 160 minima of the set, 32 bands
of five give bucket keys, and only the low four bits of each minimum are kept,
packed into ten longs.  Sets that share a bucket are compared by counting equal
four-bit fields, corrected for chance matches; the survivors are confirmed on
their full sets.

Buckets are never expanded into all their pairs.  Equal sets first collapse
into one class.  In a bucket, every class is compared with the smallest one;
after those links have been joined into components, only members outside the
bucket's largest component still need comparing with the rest.  That happens in
blocks of whole sets, which give links and no other pairs.  Two classes of a
bucket that remain uncompared are therefore already in one component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import batch_slices, binary_column, mix, shingle_sets
from tessera.sources.workspace import stored

BANDS, ROWS = 32, 5
MINIMA = BANDS * ROWS
LOW_BITS = 4
FIELDS = 64 // LOW_BITS
# Estimates this far below the threshold of 0.8 are over five standard
# deviations away.
SLACK = 0.2
# Shingles on either side of a block of sets that are compared with each other.
BLOCK_SHINGLES = 1 << 20
# Text whose shingles are made at once.
SLICE_BYTES = 1 << 20
# Wanted documents are first sought by a hash of their id with so many values.
ID_SLOTS = 1 << 20

_rng = np.random.default_rng(20)
_FLIPS = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32)[:, None]
_FACTORS = (_rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1))[:, None]

_SKETCH = "id long, n_shingles int, set_key binary, fields array<long>, bands array<long>"


def ascii_lower(text: bytes | None) -> bytes | None:
    """``text`` with A-Z in lower case and all other bytes as they are."""
    return text.lower() if text is not None else None


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of a shingle set under each of ``MINIMA`` hash permutations."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    for lo in range(0, len(values), 2048):
        np.minimum(out, ((values[lo : lo + 2048] ^ _FLIPS) * _FACTORS).min(axis=1), out=out)
    return out


def low_bit_fields(least: np.ndarray) -> np.ndarray:
    """The low bits of mixed minima, packed into 64-bit integers."""
    low = mix(least.astype(np.uint64)) & np.uint64((1 << LOW_BITS) - 1)
    shifts = np.arange(FIELDS, dtype=np.uint64) * np.uint64(LOW_BITS)
    return np.bitwise_or.reduce(low.reshape(-1, FIELDS) << shifts, axis=1).view(np.int64)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One bucket key per band, from its minima and its number."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).astype(np.uint64).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch, 1, SLICE_BYTES):
                rows = []
                for shingles in shingle_sets([ascii_lower(t) for t in binary_column(part.column(1))], size):
                    if len(shingles):
                        least = minima(shingles)
                        key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                        rows.append((len(shingles), key, low_bit_fields(least), band_keys(least)))
                    else:
                        rows.append((0, None, None, None))
                n, keys, fields, bands = zip(*rows)
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(n, pa.int32()),
                        pa.array(keys, pa.binary()),
                        pa.array(fields, longs),
                        pa.array(bands, longs),
                    ],
                    names=["id", "n_shingles", "set_key", "fields", "bands"],
                )

    return run


def _sets(size: int):
    """The full shingle set of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch, 1, SLICE_BYTES):
                sets = shingle_sets([ascii_lower(t) for t in binary_column(part.column(1))], size)
                found = pa.array([s.tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), found], names=["id", "found"])

    return run


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of the intersection and the union of each row's two sets."""
    for batch in batches:
        common, union = [], []
        for a, b in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (a, b))
            both = len(np.intersect1d(x, y, assume_unique=True))
            common.append(both)
            union.append(len(x) + len(y) - both)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(common, pa.int64()), pa.array(union, pa.int64())],
            names=["a", "b", "common", "total"],
        )


def estimated_similarity(fields_a: str, fields_b: str) -> Column:
    """Similarity of two packed sketches, corrected for fields that are equal by chance."""
    ones = int("1" * FIELDS, 16)
    differing = F.lit(0)
    for k in range(MINIMA // FIELDS):
        x = F.col(fields_a)[k].bitwiseXOR(F.col(fields_b)[k])
        x = x.bitwiseOR(F.shiftright(x, 1))
        x = x.bitwiseOR(F.shiftright(x, 2))
        differing = differing + F.bit_count(x.bitwiseAND(F.lit(ones)))
    chance = 2.0**-LOW_BITS
    return (1 - differing / F.lit(float(MINIMA)) - chance) / (1 - chance)


def estimated_similarities(fields: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The same estimate between one packed sketch and each row of ``others``."""
    x = fields ^ others
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    differing = np.bitwise_count(x & np.uint64(int("1" * FIELDS, 16))).sum(axis=1)
    chance = 2.0**-LOW_BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def _block_links(percent: int):
    """Links from each asking set to the components of the other sets in its block.

    One link per asking set and component is enough, so no more are returned.
    """

    def run(asking: pa.Table, others: pa.Table) -> pa.Table:
        links = []
        if asking.num_rows and others.num_rows:
            ids, component, fields = _block_columns(others)
            sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in others["found"]]
            sizes = np.array([len(s) for s in sets])
            starts = np.cumsum(sizes) - sizes
            known, places = np.unique(np.concatenate(sets), return_inverse=True)
            for a, own, sketch, found in zip(*_block_columns(asking), asking["found"]):
                wanted = np.frombuffer(found.as_buffer(), dtype=np.uint64)
                near = (component != own) & (estimated_similarities(sketch, fields) >= percent / 100 - SLACK)
                near = np.flatnonzero(near & (np.minimum(sizes, len(wanted)) * 100 >= np.maximum(sizes, len(wanted)) * percent))
                if not len(near):
                    continue
                marked = np.zeros(len(known), dtype=bool)
                marked[np.searchsorted(known, np.intersect1d(known, wanted, assume_unique=True))] = True
                firsts = np.cumsum(sizes[near]) - sizes[near]
                rows = np.arange(sizes[near].sum()) + np.repeat(starts[near] - firsts, sizes[near])
                common = np.add.reduceat(marked[places[rows]], firsts, dtype=np.int64)
                linked = near[common * 100 >= (len(wanted) + sizes[near] - common) * percent]
                links += [(a, ids[linked[k]]) for k in np.unique(component[linked], return_index=True)[1]]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _block_columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fields = rows["fields"].combine_chunks().flatten().to_numpy().view(np.uint64)
    return rows["id"].to_numpy(), rows["component"].to_numpy(), fields.reshape(rows.num_rows, -1)


def _links_across(open_rows: DataFrame, sketches: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links of rows outside the ``main`` component of their bucket with the bucket's other components.

    ``open_rows`` has ``main``, ``id`` and ``component``.  All rows under one
    ``main`` are compared with those outside it, in blocks of bounded size.
    """
    sets = _only(texts, open_rows).mapInArrow(_sets(size), "id long, found binary")
    known = stored(sets.join(sketches.select("id", "n_shingles", "fields"), "id"), "open_sets")
    asks = F.col("component") != F.col("main")
    sized = open_rows.join(known.select("id", "n_shingles"), "id")

    def blocks(n: Column) -> Column:
        return F.greatest(F.ceil(F.sum(n) / BLOCK_SHINGLES), F.lit(1)).cast("int")

    parts = sized.groupBy("main").agg(
        blocks(F.col("n_shingles")).alias("parts"), blocks(F.when(asks, F.col("n_shingles"))).alias("ask_parts")
    )
    rows = open_rows.join(parts, "main").join(known, "id")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        cells = side.withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        )
        names = ["main", "parts", "ask_parts", "id", "component", "fields", "found"]
        # New columns, or Spark could not tell those of the two sides apart.
        return cells.select(names).toDF(*names).groupBy("main", "parts", "ask_parts")

    asking = dealt(rows.where(asks), "ask_parts", "parts")
    return asking.cogroup(dealt(rows, "parts", "ask_parts")).applyInArrow(_block_links(percent), "a long, b long")


def _only(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose ids are ``wanted``, and a few others.

    A hash of the id has at most ``ID_SLOTS`` values, so the wanted ones are
    sent to the texts, however many ids there are, and no text is shuffled.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS)).cast("int")
    slots = wanted.select(slot.alias("slot")).distinct()
    return texts.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi").select("id", "text")


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    fields = sketches.select("id", "fields")
    likely = stored(
        pairs.join(fields.toDF("a", "fields_a"), "a")
        .join(fields.toDF("b", "fields_b"), "b")
        .where(estimated_similarity("fields_a", "fields_b") >= percent / 100 - SLACK)
        .select("a", "b"),
        "likely_pairs",
    )
    wanted = likely.select("a").union(likely.select("b")).toDF("id")
    sets = stored(_only(texts, wanted).mapInArrow(_sets(size), "id long, found binary"), "shingle_sets")
    return (
        likely.join(sets.toDF("b", "set_b"), "b")
        .join(sets.toDF("a", "set_a"), "a")
        .select("a", "b", "set_a", "set_b")
        .mapInArrow(_overlaps, "a long, b long, common long, total long")
        .where(F.col("common") * 100 >= F.col("total") * percent)
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    Two documents are linked when their sets' intersection is at least
    ``percent`` hundredths of their union.  Words are runs of other than ASCII
    white space, with A-Z in lower case.  Returns one row per document: ``id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    A text with fewer than ``shingle_words`` words is one shingle.  Null,
    empty and blank texts have no shingles and stay alone.  Rows with a null
    id can't be named in a group: they come back with a null component.  Rows
    that repeat an id share its component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sketches(shingle_words), _SKETCH), "sketches")

    classes = (
        sketches.where("set_key is not null and id is not null")
        .groupBy("set_key")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    firsts = sketches.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    members = stored(firsts.select("id", F.explode("bands").alias("band")), "band_members")
    crowded = members.groupBy("band").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(crowded, "band").select("band", "head", "id", "n"), "shared_bands")

    with_head = shared.where("id > head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_confirmed(with_head, sketches, texts, shingle_words, percent), "confirmed_links")
    joined = connected_components(links)

    placed = shared.where("n > 2 and id > head").join(joined, F.col("id") == F.col("node"), "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")
    )
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    largest = (
        sizes.groupBy("band")
        .agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select("band", F.col("top.component").alias("main"))
    )
    open_rows = stored(placed.join(largest, "band").select("main", "id", "component").distinct(), "open_rows")
    more = stored(_links_across(open_rows, sketches, texts, shingle_words, percent), "links_across")
    found = connected_components(links.union(more))

    class_of = classes.join(found, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    return sketches.join(class_of, "set_key", "left").select(
        "id",
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )
