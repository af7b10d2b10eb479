"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Texts are UTF-8 bytes; one pass over their joined buffer finds and hashes all
words, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte classes: True for ASCII white space.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes that are hashed at once; this takes some dozens of times their memory.
_SLICE_BYTES = 1 << 17

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _grow_powers(n: int) -> None:
    """Make the powers of the hash base, and of its inverse modulo 2**64, reach exponent ``n``."""
    global _powers, _inverse_powers
    if len(_powers) <= n:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(n + 1, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers, _inverse_powers = tables


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def binary_column(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of an Arrow text column."""
    return column.cast(pa.large_binary()).to_pylist()


def text_slices(texts: Sequence[bytes | None], limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges ``[lo, hi)`` of ``texts`` of about ``limit`` bytes each, one text at least."""
    lo = total = 0
    for i, text in enumerate(texts):
        total += len(text or b"")
        if total >= limit:
            yield lo, i + 1
            lo, total = i + 1, 0
    if lo < len(texts):
        yield lo, len(texts)


def column_slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges ``[lo, hi)`` of a text or binary column with about ``limit`` bytes each, one row at least.

    Taking a column apart before its values become Python objects keeps a
    worker small, since it holds those of one range at a time.
    """
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    bounds = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part)).tolist()
    return zip(bounds[:-1], bounds[1:])


def batch_slices(batch: pa.RecordBatch, column: int, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes in one of its text or binary columns."""
    for lo, hi in column_slices(batch.column(column), limit):
        yield batch.slice(lo, hi - lo)


def word_spans(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined bytes, each word's start and end there, and the first word of each text.

    The last array has one entry more than ``texts``: text ``i`` has the words
    from ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    raw = np.frombuffer(b" ".join([b"", *(t or b"" for t in texts), b""]), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[raw].view(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), dtype=np.int64, count=len(texts))
    bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))) + 1)
    return raw, starts, ends, bounds


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        first = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, first + _SLICE_BYTES, side="right")))
        part = raw[first : ends[hi - 1]]
        _grow_powers(max(len(part), _SLICE_BYTES))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _powers[: len(part)], out=sums[1:])
        begin, end = starts[lo:hi] - first, ends[lo:hi] - first
        out[lo:hi] = mix((sums[end] - sums[begin]) * _inverse_powers[begin])
        lo = hi
    return out


def word_hashes(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` and the bounds of each text among them."""
    raw, starts, ends, bounds = word_spans(texts)
    return span_hashes(raw, starts, ends), bounds


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` neighbouring words."""
    n = max(0, len(hashes) - size + 1)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = mix(out + np.uint64(k)) + hashes[k : k + n]
    return mix(out)


def shingle_sets(texts: Sequence[bytes | None], size: int) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text.

    A text with fewer words has its whole sequence as one shingle; one without
    words, or null, has none.
    """
    hashes, bounds = word_hashes(texts)
    runs = run_hashes(hashes, size)
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo >= size:
            out.append(np.unique(runs[lo : hi - size + 1]))
        else:
            out.append(run_hashes(hashes[lo:hi], int(hi - lo)) if hi > lo else hashes[:0])
    return out
