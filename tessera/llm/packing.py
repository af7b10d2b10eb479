"""Packing of tokenized documents into training sequences of a fixed length.

Bounded-space online best fit: each task keeps a fixed number of sequences
open, found through one bit per amount of free space, and puts a piece into the
open sequence where it leaves the least room.  When a new sequence is needed
and none may be opened, the fullest one is closed.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import re
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = 0
OPEN_SEQUENCES = 1024
# Text that one task packs at least, so that the sequences left open at its end are few among all.
TASK_BYTES = 16 << 20
# The vocabulary's only token that stands for a whole string in a text; rank files leave it out.
WHOLE_STRINGS = {"<|endoftext|>": 50256}
# The rule by which this byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_PACKED = (
    "id long, piece int, start long, length long, token_ids binary, sequence_id long, offset long"
)


class OpenSequences:
    """The open sequences of one task, at most ``limit`` of them, each with ``size`` places."""

    def __init__(self, size: int, limit: int) -> None:
        self.size, self.limit = size, limit
        self.free = 0  # bit f is set while a sequence with f free places is open
        self.by_free: dict[int, list[int]] = {}
        self.count = self.next_number = 0

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that takes a piece, and the piece's offset there."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = self._take(room)
        else:
            if self.count == self.limit and length < self.size:
                self._take((self.free & -self.free).bit_length() - 1)
            room, number = self.size, self.next_number
            self.next_number += 1
        if left := room - length:
            self.by_free.setdefault(left, []).append(number)
            self.free |= 1 << left
            self.count += 1
        return number, self.size - room

    def _take(self, room: int) -> int:
        """Remove an open sequence with ``room`` free places, the one that got there first."""
        numbers = self.by_free[room]
        number = numbers.pop(0)
        if not numbers:
            self.free ^= 1 << room
        self.count -= 1
        return number


class ByteTokens(dict):
    """Token ids, as little-endian 32-bit bytes, of words with the space before them.

    The vocabulary's split rule never joins text across a single space between
    two other characters, so such words are encoded once and then looked up.
    """

    LIMIT = 200_000
    _GAPS = re.compile(r" \s|\s ")
    _BREAK = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=WHOLE_STRINGS)

    def encode(self, text: str) -> bytes:
        if any(map(text.__contains__, WHOLE_STRINGS)):
            return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = ids = self.encode(" " + word)
        return ids

    def of(self, text: str) -> bytes:
        """The ids of a whole text."""
        loose = text[:1].isspace() or text[-1:].isspace() or self._GAPS.search(text)
        first, *words = self._BREAK.split(text) if loose else text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


@cache
def byte_tokens(ranks_file: str) -> ByteTokens:
    """The word cache of this worker process."""
    return ByteTokens(ranks_file)


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document: all full but the first, if one is not."""
    first = length % size or size
    return [(0, min(first, length)), *((s, size) for s in range(first, length, size))]


def _pack(ranks_file: str, size: int, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(ranks_file)
        opened = OpenSequences(size, limit)
        base = TaskContext.get().partitionId() << 40
        end = np.array([SEPARATOR], dtype="<u4").tobytes()
        schema = None
        for batch in batches:
            rows, held = [], 0
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.of(text.as_py() or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    number, offset = opened.place(length)
                    rows.append((id_, piece, start, length, ids[4 * start : 4 * (start + length)], base + number, offset))
                held += len(ids)
                if held >= 8 << 20:
                    yield _rows(rows)
                    rows, held = [], 0
            if rows:
                yield _rows(rows)

    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
             "token_ids": pa.binary(), "sequence_id": pa.int64(), "offset": pa.int64()}
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds.values())]
    return pa.RecordBatch.from_arrays(columns, names=list(kinds))


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 2048,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Tokenize documents and lay them into sequences of at most ``size`` tokens.

    ``ranks_file`` is a byte-level vocabulary in rank form, readable under the
    same path on every executor.  Each document ends with token 0.  Only
    documents longer than a sequence are cut; the first piece takes the rest,
    so all others fill a sequence of their own.  Returns one row per piece:
    ``id``, ``piece``, ``start`` (tokens of the document before it), ``length``,
    ``token_ids`` (little-endian 32-bit integers), ``sequence_id`` and
    ``offset``.  Tokens of a sequence are its pieces by offset, without gaps.

    Every task packs the rows it reads, in their order, so nothing is shuffled
    and a repeated task gives the same sequences.  Small partitions are read
    together, ``TASK_BYTES`` of text or more to a task.  Null and empty texts are
    one token long; null and repeated ids are packed like others.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    tasks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES + 1
    return texts.coalesce(tasks).mapInArrow(_pack(ranks_file, size, open_sequences), _PACKED)
