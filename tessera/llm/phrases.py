"""Phrases whose words occur together far more often than apart.

A language's text is a weighted de Bruijn graph: its nodes are runs of words,
and its edges are the longest phrases counted, which join two overlapping nodes.
Only these edges are gathered from the texts, together with the shorter ones
where a piece ends.  The count of every shorter phrase follows from them: what
flows out of a node, plus the pieces that end there.

A phrase with one continuation, or one beginning, that takes all of its flow lies
on an unbranched path and is compacted into the longer phrase.

Rare words and pairs can't be part of a frequent phrase, so texts are cut there
first.  They are told by tables of ``SLOTS`` bits, the same size for any amount
of text; a rare pair that shares the bit of a frequent one costs time, and its
true count drops it later.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import batch_slices, binary_column, mix, run_hashes, span_hashes, word_spans
from tessera.sources.workspace import stored

SLOT_BITS = 26
SLOTS = 1 << SLOT_BITS
# Text that is taken apart at once, in bytes; this takes some dozens of times its memory.
TEXT_AT_ONCE = 1 << 18
# Rows of counts that a task gathers before it adds them up, and that it hands on together.
ROWS_AT_ONCE = 1 << 20
ROWS_A_BATCH = 1 << 16
# Phrases whose text is put together at once; this takes many times the memory of the text.
PHRASES_AT_ONCE = 1 << 16
UNDETERMINED = "und"

# A-Z become a-z, and what ends a piece becomes a line feed.
_PLAIN = bytes(0x0A if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256)).lower()


class Pieces:
    """The words of some texts, with the language and the piece that each is in."""

    def __init__(self, texts: list[bytes | None], langs: list[str]) -> None:
        self.raw, self.starts, self.ends, bounds = word_spans([t.translate(_PLAIN) if t else t for t in texts])
        self.langs, codes = np.unique(np.array(langs, dtype=object), return_inverse=True)
        self.lang = np.repeat(codes, np.diff(bounds))
        seeds = [hashlib.blake2b(lang.encode(), digest_size=8).digest() for lang in self.langs]
        self.seeds = np.frombuffer(b"".join(seeds), dtype=np.uint64)[self.lang]
        self.hashes = span_hashes(self.raw, self.starts, self.ends)
        breaks = np.cumsum(self.raw == 0x0A)[self.starts]
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        # Whether each word and the next are in one piece.
        self.goes_on = np.append((breaks[1:] == breaks[:-1]) & (text[1:] == text[:-1]), False)[: len(text)]

    def keys(self, size: int) -> np.ndarray:
        """The hash of each run of ``size`` words together with their language."""
        found = run_hashes(self.hashes, size)
        return mix(found + self.seeds[: len(found)])

    def phrases(self, first: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """The text of runs of words, with one space between two."""
        parts = [slice(at, at + PHRASES_AT_ONCE) for at in range(0, len(first), PHRASES_AT_ONCE)]
        return pa.concat_arrays([self._joined(first[part], sizes[part]) for part in parts])

    def _joined(self, first: np.ndarray, sizes: np.ndarray) -> pa.Array:
        words = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        lengths = self.ends[words] - self.starts[words] + 1
        ends = np.cumsum(lengths)
        picked = self.raw[np.repeat(self.starts[words] - ends + lengths, lengths) + np.arange(lengths.sum())]
        picked[ends - 1] = 0x20
        last = np.zeros(len(picked), dtype=bool)
        last[ends[np.cumsum(sizes) - 1] - 1] = True
        offsets = np.concatenate(([0], ends[np.cumsum(sizes) - 1])) - np.arange(len(sizes) + 1)
        return pa.Array.from_buffers(
            pa.large_string(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(picked[~last])]
        ).cast(pa.string())

    def names(self, first: np.ndarray) -> pa.Array:
        """The language of some words."""
        return pa.array(self.langs[self.lang[first]], pa.string())


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Pieces]:
    for batch in batches:
        for part in batch_slices(batch, 0, TEXT_AT_ONCE):
            pieces = Pieces(binary_column(part.column(0)), part.column(1).to_pylist())
            if len(pieces.hashes):
                yield pieces


def _added_up(counts: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of counts (``n``) with those of equal ``keys`` added up, as far as ``ROWS_AT_ONCE`` rows hold them.

    Sums stay and take in later counts until they fill half of those rows.
    """
    held: list[pa.RecordBatch] = []
    rows = 0

    def add_up() -> int:
        sums = pa.Table.from_batches(held).group_by(keys, use_threads=False).aggregate([("n", "sum")])
        held[:] = sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches(ROWS_A_BATCH)
        return sums.num_rows

    for batch in counts:
        held.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            rows = add_up()
            if rows >= ROWS_AT_ONCE // 2:
                yield from held
                held.clear()
                rows = 0
    if held:
        add_up()
        yield from held


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _added_up(_words(batches), ["lang", "phrase", "slot"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pieces in _pieces(batches):
        keys, first, counts = np.unique(pieces.keys(1), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pieces.names(first), pieces.phrases(first, np.ones(len(first), dtype=np.int64)), pa.array(_slots(keys)), pa.array(counts)],
            names=["lang", "phrase", "slot", "n"],
        )


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _listed(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    slots = keys >> np.uint64(64 - SLOT_BITS)
    return (table[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def bit_table(slots: DataFrame) -> np.ndarray:
    """The ``SLOTS`` bits in which those of the column ``slot`` are set: 8 MB, however many there are."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("slot", F.lit(64)).cast("int"))
    words = slots.groupBy(F.expr("slot div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(SLOTS // 64, dtype=np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def _pair_counts(words):
    """How often pairs of frequent words occur, under 40-bit keys."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _pieces(batches):
            known = _listed(words.value, pieces.keys(1))
            keys = pieces.keys(2)[known[:-1] & known[1:] & pieces.goes_on[:-1]]
            pairs, counts = np.unique(keys >> np.uint64(24), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], names=["pair", "n"])

    return lambda batches: _added_up(found(batches), ["pair"])


def _longest_phrases(pairs, most: int):
    """From every word, the longest phrase of up to ``most`` words within a chain of frequent pairs."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _pieces(batches):
            joined = pieces.goes_on.copy()
            joined[:-1] &= _listed(pairs.value, pieces.keys(2))
            places = np.arange(len(joined))
            chain_end = np.minimum.accumulate(np.where(joined, len(joined), places)[::-1])[::-1]
            sizes = np.minimum(chain_end - places + 1, most)
            for size in range(2, most + 1):
                first = np.flatnonzero(sizes == size)
                _, at, counts = np.unique(pieces.keys(size)[first], return_index=True, return_counts=True)
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pieces.names(first[at]),
                            pieces.phrases(first[at], np.full(len(at), size)),
                            pa.array(np.full(len(at), size, dtype=np.int32)),
                            pa.array(counts),
                        ],
                        names=["lang", "phrase", "words", "n"],
                    )

    return lambda batches: _added_up(found(batches), ["lang", "phrase", "words"])


def phrase_counts(texts: DataFrame, least: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of all phrases of 2 to ``most`` words that occur ``least`` times or more.

    ``texts`` has ``text`` and ``lang``.  Both results have ``lang``,
    ``phrase``, ``words`` (how many) and ``n``.
    """
    context = texts.sparkSession.sparkContext
    words = texts.mapInArrow(_word_counts, "lang string, phrase string, slot long, n long")
    words = stored(words.groupBy("lang", "phrase").agg(F.first("slot").alias("slot"), F.sum("n").alias("n")), "word_counts")
    frequent = context.broadcast(bit_table(words.where(F.col("n") >= least)))

    pairs = texts.mapInArrow(_pair_counts(frequent), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    slot = F.shiftrightunsigned("pair", 40 - SLOT_BITS).alias("slot")
    often = context.broadcast(bit_table(pairs.where(F.col("n") >= least).select(slot)))

    edges = texts.mapInArrow(_longest_phrases(often, most), "lang string, phrase string, words int, n long")
    edges = stored(edges.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")), "longest_phrases")
    level = edges.where(F.col("words") == most)
    found = []
    for size in range(most, 1, -1):
        level = stored(level.where("n > 0"), f"phrases_of_{size}")
        found.append(level.where(F.col("n") >= least))
        # A shorter phrase occurs as often as its continuations do, and where its piece ends.
        flow = level.select("lang", F.substring_index("phrase", " ", size - 1).alias("phrase"), F.lit(size - 1).alias("words"), "n")
        ends = edges.where(F.col("words") == size - 1)
        level = flow.union(ends).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    return words.select("lang", "phrase", F.lit(1).alias("words"), "n"), phrases


def _without_first(phrase: str) -> str:
    return f"substring({phrase}, instr({phrase}, ' ') + 1)"


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, most_words: int = 5, top: int = 2000
) -> DataFrame:
    """The phrases of each language that occur most above what their parts would lead one to expect.

    A-Z count as a-z.  Texts are split into pieces at ``.,;:!?`` and line ends,
    and those into words at spaces and tabs; phrases don't cross pieces.  A
    phrase of 2 to ``most_words`` words that occurs ``a`` times, ``least`` or more,
    is cut after each of its words; with ``l`` and ``r``, the counts of the two parts,
    and ``n`` words in all, the cut scores ``1000 * a * n / (l * r)``, rounded down.  The
    lowest counts, the first of equals.  Phrases inside a longer one that occurs
    as often are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of the
    first ``top`` per language, ties by higher ``a``, then by phrase.  A null
    language is ``und``; null and empty texts have no words.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(lang_col), F.lit(UNDETERMINED)).alias("lang"))
    words, phrases = phrase_counts(texts, least, most_words)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))

    longer = phrases.where("words > 2")
    heads = longer.select("lang", F.expr("substring_index(phrase, ' ', words - 1)").alias("phrase"), "n")
    tails = longer.select("lang", F.expr(_without_first("phrase")).alias("phrase"), "n")
    paths = heads.union(tails).groupBy("lang", "phrase").agg(F.max("n").alias("through"))
    branching = stored(
        phrases.join(paths, ["lang", "phrase"], "left").where("through is null or through < n").select("lang", "phrase", "words", F.col("n").alias("a")),
        "branching_phrases",
    )

    parts = words.where(F.col("n") >= least).union(phrases).select("lang", "phrase", "n")
    cuts = branching.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.select(
        "*",
        F.expr("substring_index(phrase, ' ', cut)").alias("first_part"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("last_part"),
    )
    scored = (
        cuts.join(parts.toDF("lang", "first_part", "l"), ["lang", "first_part"])
        .join(parts.toDF("lang", "last_part", "r"), ["lang", "last_part"])
        .join(totals, "lang")
        .withColumn("score", F.expr("1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)) div (cast(l as decimal(18, 0)) * r)"))
    )
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
