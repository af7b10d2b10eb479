"""Stupid-backoff language-model scores of documents against the rest of their corpus.

Documents are dealt to groups.  Each group sums up its own n-grams first, so a
frequent one travels once per group and not once per occurrence.  The sums go to
partitions of the n-gram count table by hash, which add them up and answer each
group with the totals; the group then scores its documents.  A document's own
n-grams are taken out of the counts, or every n-gram would be known.

An n-gram travels as the distance of its hash from the one before it in sorted
order, and partitions are ranges of hashes, so neighbours stay together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import binary_column, mix, run_hashes, word_hashes

BACKOFF = 0.4
GROUP_BYTES = 8 << 20
TABLE_BYTES = 16 << 20

_SUMS = "part int, doc_group int, grams binary, counts binary"
_TOTALS = "doc_group int, part int, totals binary"
_SCORED = "id long, n_words long, log_score double"

# Hashes of n-grams have so many bits: of 200 million n-grams, about ten share theirs with another.
HASH_BITS = 52
# The n-gram without words: it occurs once per word, so its count is the corpus length.
_EMPTY = np.uint64(1)


def document_grams(texts: list[bytes | None], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at every word, one row for each n from 0 to ``order``; and the texts' bounds.

    Where a text has too few words before one, the n-gram is 0.
    """
    hashes, bounds = word_hashes([t.lower() if t else t for t in texts])
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    grams = np.zeros((order + 1, len(hashes)), dtype=np.uint64)
    grams[0] = _EMPTY
    for n in range(1, min(order, len(hashes)) + 1):
        grams[n, n - 1 :] = np.maximum(mix(run_hashes(hashes, n) + np.uint64(n)) >> np.uint64(64 - HASH_BITS), np.uint64(2))
        grams[n, place < n - 1] = 0
    return grams, bounds


def partition_edges(parts: int) -> np.ndarray:
    """The first hash of each partition of the count table, and the end of the last one."""
    return np.array([(part << HASH_BITS) // parts for part in range(parts + 1)], dtype=np.uint64)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes as the largest needs, those of equal weight together, as they compress best."""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: pa.Scalar) -> np.ndarray:
    """The numbers that were ``packed``."""
    raw = np.frombuffer(data.as_buffer(), dtype=np.uint8)
    columns = raw[1:].reshape(raw[0], -1).T
    out = np.zeros((len(columns), 8), dtype=np.uint8)
    out[:, : raw[0]] = columns
    return out.view("<u8").ravel()


def _texts(docs: pa.Table) -> list[bytes | None]:
    return binary_column(docs["text"].combine_chunks())


def _group_sums(order: int, parts: int):
    """The n-grams of one group of documents with their counts, by partition of the count table."""

    def run(key: tuple, docs: pa.Table) -> pa.Table:
        found, counts = np.unique(document_grams(_texts(docs), order)[0], return_counts=True)
        found, counts = found[found > 0], counts[found > 0]
        edges = partition_edges(parts)
        bounds = np.searchsorted(found, edges)
        full = np.flatnonzero(np.diff(bounds))
        ranges = [slice(bounds[p], bounds[p + 1]) for p in full]

        return pa.table(
            {
                "part": pa.array(full, pa.int32()),
                "doc_group": pa.array([key[0].as_py()] * len(full), pa.int32()),
                "grams": pa.array([packed(np.diff(found[r], prepend=edges[p])) for p, r in zip(full, ranges)], pa.binary()),
                "counts": pa.array([packed(counts[r]) for r in ranges], pa.binary()),
            }
        )

    return run


def _add_up(rows: pa.Table) -> pa.Table:
    """Add up one partition of the count table and answer each group with its n-grams' totals."""
    grams = [np.cumsum(unpacked(x), dtype=np.uint64) for x in rows["grams"]]
    counts = np.concatenate([unpacked(x) for x in rows["counts"]])
    places = np.unique(np.concatenate(grams), return_inverse=True)[1]
    totals = np.bincount(places, counts).astype(np.uint64)[places]
    ends = np.cumsum([len(g) for g in grams])
    answers = [packed(totals[end - len(g) : end]) for g, end in zip(grams, ends)]
    return pa.table({"doc_group": rows["doc_group"], "part": rows["part"], "totals": pa.array(answers, pa.binary())})


def log_scores(grams: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The log score of every word, from how often each n-gram occurs in other documents.

    The longest n-gram that others have counts, relative to its context; each
    longer one that they lack costs the factor ``BACKOFF``.  A word that they
    lack altogether scores as one in all their words and itself.
    """
    order, cost = len(grams) - 1, np.log(BACKOFF)
    scores, done = np.zeros(grams.shape[1]), np.zeros(grams.shape[1], dtype=bool)
    for n in range(order, 0, -1):
        context = others[0] if n == 1 else np.concatenate((others[n - 1, :1], others[n - 1, :-1]))
        known = ~done & (grams[n] > 0) & (others[n] > 0)
        scores[known] += np.log(others[n, known] / context[known])
        done |= known
        scores[~done & (grams[n] > 0)] += cost
    scores[~done] -= np.log(others[0, ~done] + 1)
    return scores


def _group_scores(order: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        grams, bounds = document_grams(_texts(docs), order)
        found, places = np.unique(grams, return_inverse=True)
        places = places.reshape(grams.shape)
        totals = np.zeros(len(found))
        if answers.num_rows:
            totals[found > 0] = np.concatenate([unpacked(x) for x in answers.sort_by("part")["totals"]])
        counts = np.diff(bounds)
        text = np.repeat(np.arange(len(counts)), counts)
        others = np.empty(grams.shape)
        for n in range(order + 1):
            _, same, own = np.unique(text * len(found) + places[n], return_inverse=True, return_counts=True)
            others[n] = totals[places[n]] - own[same]
        sums = np.bincount(text, log_scores(grams, others), len(counts))
        return pa.table(
            {"id": docs["id"], "n_words": pa.array(counts, pa.int64()), "log_score": pa.array(sums, mask=counts == 0)}
        )

    return run


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 2) -> DataFrame:
    """Score each document by how well the other documents' n-grams foretell its words.

    Words are runs of other than ASCII white space, with A-Z in lower case;
    n-grams have up to ``order`` words and don't cross documents.  Returns
    ``id``, ``n_words`` and ``log_score``, the sum of the words' natural log
    scores, which is null for null, empty and blank texts.  Rows that repeat an
    id are documents of their own.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, parts = size // GROUP_BYTES + 1, size // TABLE_BYTES + 1
    dealt = texts.withColumn("doc_group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).groupBy("doc_group")
    totals = dealt.applyInArrow(_group_sums(order, parts), _SUMS).groupBy("part").applyInArrow(_add_up, _TOTALS)
    return dealt.cogroup(totals.groupBy("doc_group")).applyInArrow(_group_scores(order), _SCORED)
