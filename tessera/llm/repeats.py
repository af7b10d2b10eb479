"""Removal of byte strings that a collection holds more than once.

A string of ``length`` bytes is repeated if it starts at two places or more.
Texts are cut into segments by content: every window of ``length`` bytes is
anchored at the ``ANCHOR_BYTES`` bytes with the least hash in it, and a segment
is a row of windows with one anchor.  Equal windows have equal anchors, so only
segments with equal anchors can share a window.  Most anchors occur once, which
settles their windows, as do equal segments.

The other segments meet in groups of bounded size, where a suffix array tells
their windows apart.  It is built by two-stage sorting: only the suffixes
smaller than their successors are sorted directly, the others follow from a scan
over the buckets of first bytes.  Neighbours with a common prefix of ``length``
bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import batch_slices, binary_column, mix, span_hashes
from tessera.sources.workspace import stored

ANCHOR_BYTES = 32
# Bytes of segments that one task compares at once.
GROUP_BYTES = 4 << 20

_SEGMENTS = "id long, print int, start long, windows int, back int, anchor long, content long"


def anchor_order(raw: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``ANCHOR_BYTES`` bytes from each position."""
    out = (raw.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    step = 1
    while step < ANCHOR_BYTES:
        out = out[:-step] * np.uint32(0x85EBCA6B) + (out[step:] ^ (out[step:] >> np.uint32(15)))
        step *= 2
    out = (out ^ (out >> np.uint32(16))) * np.uint32(0x7FEB352D)
    return out ^ (out >> np.uint32(15))


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """The first place of the least of the ``width`` values from each position."""
    least = (values.astype(np.uint64) << np.uint64(32)) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Each segment's text, first byte there, number of windows, bytes before its anchor, and hashes of anchor and bytes."""
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(raw) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    anchors = least_places(anchor_order(raw), length - ANCHOR_BYTES + 1)
    # Windows run within one text; those that would leave theirs belong to no segment.
    owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))
    counts = np.bincount(owner, minlength=len(texts))
    window = np.arange(len(owner)) + np.repeat(ends - sizes - np.cumsum(counts) + counts, counts)
    fresh = np.ones(len(window), dtype=bool)
    fresh[1:] = (anchors[window[1:]] != anchors[window[:-1]]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(fresh)
    windows = np.diff(np.append(first, len(window)))
    start = window[first]
    key = np.zeros(len(start), dtype=np.uint64)
    words = np.lib.stride_tricks.sliding_window_view(raw, 8)
    for at in range(0, ANCHOR_BYTES, 8):
        part = np.ascontiguousarray(words[anchors[start] + at]).view(np.uint64).reshape(-1)
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + part)
    content = span_hashes(raw, start, start + windows - 1 + length)
    return owner[first], start - (ends - sizes)[owner[first]], windows, anchors[start] - start, key.view(np.int64), content.view(np.int64)


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch, 2):
                texts = binary_column(part.column(2))
                text, start, windows, back, anchor, content = segments([t or b"" for t in texts], length)
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(rows),
                        part.column(1).take(rows),
                        pa.array(start),
                        pa.array(windows.astype(np.int32)),
                        pa.array(back.astype(np.int32)),
                        pa.array(anchor),
                        pa.array(content),
                    ],
                    names=["id", "print", "start", "windows", "back", "anchor", "content"],
                )

    return run


def suffix_order(raw: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` positions of ``raw`` in the order of the ``depth`` bytes that follow each.

    ``raw`` must end with ``depth`` zeros.  The result also holds the positions
    that the wanted ones had to be induced from.
    """
    places = np.arange(len(raw))
    differs = np.append(raw[1:] != raw[:-1], True)
    following = np.minimum.accumulate(np.where(differs, places, len(raw) - 1)[::-1])[::-1]
    smaller = raw[following] < raw[np.minimum(following + 1, len(raw) - 1)]
    smaller |= following == len(raw) - 1
    # A suffix greater than its successor is placed by it, so that one is needed as well.
    base = np.minimum.accumulate(np.where(smaller, places, len(raw))[::-1])[::-1]
    reach = np.zeros(len(raw) + 1, dtype=np.int32)
    reach += np.append(wanted, False)
    reach -= np.bincount(base[wanted] + 1, minlength=len(reach)).astype(np.int32)
    needed = np.cumsum(reach[:-1]) > 0

    direct = np.flatnonzero(needed & smaller)
    strings = np.lib.stride_tricks.sliding_window_view(np.append(raw, np.zeros(depth, dtype=np.uint8)), depth)[direct]
    strings = pa.FixedSizeBinaryArray.from_buffers(pa.binary(depth), len(direct), [None, pa.py_buffer(np.ascontiguousarray(strings))])
    direct = direct[pc.sort_indices(strings).to_numpy()]
    bounds = np.searchsorted(raw[direct], np.arange(257))

    induced = needed & ~smaller
    queued: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        layer = np.concatenate(queued[byte]) if queued[byte] else direct[:0]
        bucket = []
        while len(layer):
            bucket.append(layer)
            before = layer[layer > 0] - 1
            layer = before[induced[before] & (raw[before] == byte)]
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        found = np.concatenate(bucket)
        out.append(found)
        before = found[found > 0] - 1
        before = before[induced[before] & (raw[before] > byte)]
        firsts = raw[before]
        before = before[np.argsort(firsts, kind="stable")]
        ends = np.cumsum(np.bincount(firsts, minlength=256))
        for other in np.unique(firsts):
            queued[other].append(before[ends[other - 1] if other else 0 : ends[other]])
    return np.concatenate(out)


def common_prefixes(raw: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes, up to ``depth``, each of the ordered positions shares with the one before it."""
    out = np.zeros(len(order), dtype=np.int64)
    strings = np.lib.stride_tricks.sliding_window_view(raw, depth)
    for lo in range(1, len(order), 1 << 16):
        part = strings[order[lo - 1 : lo + (1 << 16)]]
        same = part[1:] == part[:-1]
        out[lo : lo + len(same)] = np.where(same.all(axis=1), depth, (~same).argmax(axis=1))
    return out


def repeated_windows(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, whether each of its windows of ``length`` bytes also starts elsewhere among them."""
    raw = np.frombuffer(b"".join(strings) + bytes(length), dtype=np.uint8)
    sizes = np.array([len(s) for s in strings])
    counts = np.maximum(sizes - length + 1, 0)
    starts = np.cumsum(sizes) - sizes
    windows = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    wanted = np.zeros(len(raw), dtype=bool)
    wanted[windows] = True
    order = suffix_order(raw, wanted, length)
    order = order[wanted[order]]
    same = common_prefixes(raw, order, length) >= length
    again = np.zeros(len(raw), dtype=bool)
    again[order] = same | np.append(same[1:], False)
    return np.split(again[windows], np.cumsum(counts)[:-1])


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs of true values."""
    edges = np.flatnonzero(np.diff(marked.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2] - edges[::2]


def _single_runs(length: int):
    """Windows of one group's segments that occur once, for segments that occur once themselves."""

    def run(rows: pa.Table) -> pa.Table:
        found = repeated_windows([s.as_buffer().to_pybytes() for s in rows["found"]], length)
        picked, starts, windows = [], [], []
        for row, (again, copies, start) in enumerate(zip(found, rows["copies"].to_pylist(), rows["start"].to_pylist())):
            if copies == 1:
                first, count = runs(~again)
                picked.append(np.full(len(first), row))
                starts.append(first + start)
                windows.append(count)
        places = pa.array(np.concatenate(picked) if picked else np.zeros(0, dtype=np.int64))
        return pa.table(
            {
                "id": rows["id"].take(places),
                "print": rows["print"].take(places),
                "start": pa.array(np.concatenate(starts) if starts else np.zeros(0), pa.int64()),
                "windows": pa.array(np.concatenate(windows) if windows else np.zeros(0), pa.int32()),
            }
        )

    return run


def _halved(rows: DataFrame, length: int) -> DataFrame:
    """Each segment as up to two, by how far their windows begin before the anchor.

    All windows from ``near`` to ``far`` bytes before an anchor share the bytes
    between, which are more the closer the two are; they are the new anchor.
    """
    middle = F.expr("(near + far) div 2").cast("int")
    halves = F.array(
        F.struct(F.col("near"), middle.alias("far")), F.struct((middle + 1).alias("near"), F.col("far"))
    )
    parts = rows.select("id", "print", "start", "windows", "back", "copies", "found", F.explode(halves).alias("half"))
    parts = parts.select("*", "half.*", F.greatest(F.lit(0), F.expr("back - half.far")).alias("skip"))
    parts = parts.withColumn("windows", F.least(F.col("windows") - 1, F.col("back") - F.col("near")) - F.col("skip") + 1)
    parts = parts.where("windows > 0 and near <= far").select(
        "id",
        "print",
        (F.col("start") + F.col("skip")).alias("start"),
        "windows",
        (F.col("back") - F.col("skip")).alias("back"),
        "near",
        "far",
        "copies",
        F.expr(f"substring(found, skip + 1, windows + {length - 1})").alias("found"),
    )
    shared = F.expr(f"substring(found, back - near + 1, near - far + {length})")
    return (
        parts.groupBy("found", "windows", "back", "near", "far")
        .agg(F.min(F.struct("id", "print", "start")).alias("place"), F.sum("copies").alias("copies"))
        .select("place.*", "windows", "back", "near", "far", F.xxhash64(shared, "near", "far").alias("anchor"), "copies", "found")
    )


def _compared(rows: DataFrame, length: int, group_bytes: int) -> DataFrame:
    """The windows of segments (with their bytes in ``found``) that no other segment of their anchor has.

    Anchors with more segments than one task should hold are cut in halves
    until they fit: a half's windows share more bytes, so fewer segments meet
    under each, and one window alone meets only its equals, which are one row.
    """
    rows = rows.withColumns({"near": F.lit(0), "far": F.lit(length - ANCHOR_BYTES)})
    single = []
    while True:
        rows = stored(rows, "segments_to_compare")
        size = F.sum(F.octet_length("found"))
        sizes = rows.groupBy("anchor").agg(size.alias("bytes"), F.count("*").alias("variants"))
        large = sizes.where((F.col("bytes") > group_bytes) & (F.col("variants") > 1)).select("anchor")
        total = rows.agg(size).first()[0] or 0
        group = F.pmod(F.xxhash64("anchor"), F.lit(total // group_bytes + 1)).cast("int")
        fitting = rows.join(large, "anchor", "left_anti").select("id", "print", "start", "copies", "found", group.alias("segment_group"))
        single.append(
            fitting.groupBy("segment_group").applyInArrow(_single_runs(length), "id long, print int, start long, windows int")
        )
        if large.isEmpty():
            break
        rows = _halved(rows.join(large, "anchor", "left_semi"), length)
    out = single[0]
    for more in single[1:]:
        out = out.union(more)
    return out


def _segment_bytes(length: int):
    """The bytes of chosen segments, cut out of their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch, 2):
                rows, found = [], []
                for id_, mark, text, chosen in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), binary_column(part.column(2)), part.column(3).to_pylist()):
                    for c in chosen:
                        rows.append((id_, mark, *c.values()))
                        found.append(text[c["start"] : c["start"] + c["windows"] - 1 + length])
                columns = list(zip(*rows)) or [()] * 7
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, k) for c, k in zip(columns, kinds)), pa.array(found, pa.binary())],
                    names=["id", "print", "start", "windows", "back", "anchor", "copies", "found"],
                )

    return run


def _remaining(length: int):
    """What is left of each text without its repeated windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch, 1):
                rows = []
                for text, single in zip(binary_column(part.column(1)), part.column(2)):
                    text = text or b""
                    bounds = np.zeros(len(text) + 1, dtype=np.int32)
                    if len(text) >= length:
                        # Windows count as repeated unless they are known to be single.
                        again = np.ones(len(text) - length + 1, dtype=bool)
                        for start, windows in zip(*_pairs(single)):
                            again[start : start + windows] = False
                        first, count = runs(again)
                        np.add.at(bounds, first, 1)
                        np.add.at(bounds, first + count - 1 + length, -1)
                    gone = np.cumsum(bounds[:-1]) > 0
                    kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                    rows.append((len(text), int(gone.sum()), len(runs(gone)[0]), kept))
                n, removed, spans, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return run


def _pairs(single: pa.Scalar) -> tuple[list[int], list[int]]:
    values = single.values
    return (values.field("start").to_pylist(), values.field("windows").to_pylist()) if values is not None else ([], [])


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Cut every string of ``length`` bytes that occurs more than once out of all texts.

    Strings are judged on the input, may overlap and don't cross texts.
    Returns one row per document: ``id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept``, the other bytes together.

    Null and empty texts have no bytes.  Rows that repeat a text lose all of it,
    whatever their ids, if it is long enough.  ``length`` must exceed
    ``ANCHOR_BYTES``.
    """
    whole = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    # Ids may be null or repeated, so a hash of the text goes with them.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(whole).alias("print"), whole.alias("text"))
    place = F.min(F.struct("id", "print", "start", "windows", "back")).alias("place")
    distinct = texts.mapInArrow(_cut(length), _SEGMENTS).groupBy("anchor", "content").agg(place, F.count("*").alias("copies"))
    distinct = stored(distinct.select("anchor", "place.*", "copies"), "distinct_segments")
    shared = stored(distinct.groupBy("anchor").count().where("count > 1").select("anchor"), "shared_anchors")

    chosen = distinct.join(shared, "anchor", "left_semi").groupBy("id", "print").agg(
        F.collect_list(F.struct("start", "windows", "back", "anchor", "copies")).alias("chosen")
    )
    cut = _joined(texts, chosen, "inner").select("id", "print", "text", "chosen").mapInArrow(
        _segment_bytes(length), "id long, print int, start long, windows int, back int, anchor long, copies long, found binary"
    )
    alone = distinct.where("copies = 1").join(shared, "anchor", "left_anti").select("id", "print", "start", "windows")
    single = alone.union(_compared(cut, length, group_bytes)).groupBy("id", "print").agg(F.collect_list(F.struct("start", "windows")).alias("single"))
    return _joined(texts, single, "left").select("id", "text", "single").mapInArrow(
        _remaining(length), "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _joined(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Join on document id and print, where a null id equals a null id."""
    other = lists.withColumnsRenamed({"id": "other_id", "print": "other_print"})
    return texts.join(other, F.col("id").eqNullSafe(F.col("other_id")) & (F.col("print") == F.col("other_print")), how)
