"""Language of texts by a linear-chain conditional random field over their words.

Each word gets a score per language from its hashed character n-grams (those
that touch a word's edge are its affixes) and from lexicons of frequent words;
learned transition scores say how rarely the language changes between words.
Forward-backward gives every word's language probabilities, also in texts that
switch languages.  All words of a batch are scored at once in numpy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.samples import labelled_sample
from tessera.llm.words import column_slices, span_hashes, word_spans

UNDETERMINED = "und"
GRAMS = (2, 3, 4)
BUCKETS = 1 << 16
BLOCK_WORDS = 64
CONTEXT_WORDS = 16
LEXICON_WORDS = 400
TRAINING_SEQUENCES = 6000
# Text whose words are scored at once.
SLICE_BYTES = 1 << 18

# ASCII bytes other than letters separate words; bytes of other letters stay.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def letters(text: str | None) -> bytes:
    """The lower-case UTF-8 words of a text, or nothing if it has no letter."""
    if not text:
        return b""
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS)
    if words.isspace() or not words.isascii() and not any(map(str.isalpha, text)):
        return b""
    return words


def gram_buckets(raw: np.ndarray, n: int) -> np.ndarray:
    """A bucket for the ``n`` bytes from each position; 0 where they don't belong to one word."""
    out = np.zeros(len(raw), dtype=np.int32)
    if len(raw) < n:
        return out
    end = len(raw) - n + 1
    code = np.full(end, n, dtype=np.uint32)
    for k in range(n):
        code = (code ^ raw[k : k + end]) * np.uint32(0x01000193)
    code ^= code >> np.uint32(15)
    code = code * np.uint32(0x2C1B3C6D)
    own = (code >> np.uint32(16)).astype(np.int32) % (BUCKETS - 1) + 1
    space = raw == 0x20
    broken = space[:end] & space[1 : 1 + end] if n == 2 else np.logical_or.reduce([space[k : k + end] for k in range(1, n - 1)])
    own[broken] = 0
    out[:end] = own
    return out


def marginals(scores: np.ndarray, filled: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities by forward-backward, and expected counts of label changes.

    ``scores`` is blocks x words x labels in log space; ``filled`` says which
    words exist, from the front of each block.
    """
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    steps = emit.shape[1]
    for t in range(1, steps):
        now = (forward[:, t - 1] @ move) * emit[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        now = (backward[:, t + 1] * emit[:, t + 1]) @ move.T
        backward[:, t] = np.where(filled[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    pairs = forward[:, :-1, :, None] * move * (emit * backward)[:, 1:, None, :]
    pairs = pairs / pairs.sum(axis=(2, 3), keepdims=True) * filled[:, 1:, None, None] if steps > 1 else pairs
    return both, pairs.sum(axis=(0, 1))


def posteriors(scores: np.ndarray, filled: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label probabilities alone, step by step in little memory."""
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions).astype(emit.dtype)
    out = np.empty_like(emit)
    out[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, emit.shape[1]):
        now = (out[:, t - 1] @ move) * emit[:, t]
        out[:, t] = now / now.sum(axis=1, keepdims=True)
    later = np.ones_like(emit[:, 0])
    for t in range(emit.shape[1] - 2, -1, -1):
        now = (later * emit[:, t + 1]) @ move.T
        later = np.where(filled[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1)
        out[:, t] *= later
    return out / out.sum(axis=2, keepdims=True)


@dataclass
class LanguageModel:
    """Learned weights: n-gram buckets, lexicon membership and transitions, one column per language."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray  # sorted word hashes
    listed: np.ndarray  # for each of them, the languages whose lexicon has it
    listed_weights: np.ndarray
    transitions: np.ndarray

    def members(self, hashes: np.ndarray) -> np.ndarray:
        """For each word hash, the languages whose lexicon has it."""
        if not len(self.lexicon):
            return np.zeros((len(hashes), len(self.languages)), dtype=np.float32)
        at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return self.listed[at] * (self.lexicon[at] == hashes)[:, None]

    def word_scores(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each word's score per language, without its neighbours."""
        total = np.zeros((len(raw), len(self.languages)), dtype=np.float32)
        for n in GRAMS:
            total += self.grams[gram_buckets(raw, n)]
        scores = np.add.reduceat(total, starts - 1, axis=0)
        return scores + self.members(span_hashes(raw, starts, ends)) @ self.listed_weights

    def label(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of all words, and each text's bounds among them."""
        raw, starts, ends, bounds = word_spans(texts)
        if not len(starts):
            return np.zeros((0, len(self.languages)), dtype=np.float32), bounds
        scores = self.word_scores(raw, starts, ends)
        # Texts are labelled in blocks, each with its neighbouring words, so that none is judged at a cut.
        counts = np.diff(bounds)
        blocks = -(-counts // BLOCK_WORDS)
        block = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begin = np.repeat(bounds[:-1], blocks) + np.maximum(block * BLOCK_WORDS - CONTEXT_WORDS, 0)
        words = begin[:, None] + np.arange(BLOCK_WORDS + 2 * CONTEXT_WORDS)
        filled = words < np.repeat(bounds[1:], blocks)[:, None]
        held = scores[np.minimum(words, len(scores) - 1)] * filled[:, :, None]
        found = posteriors(held, filled, self.transitions)
        own = np.repeat(np.cumsum(blocks) - blocks, counts) + (np.arange(len(scores)) - np.repeat(bounds[:-1], counts)) // BLOCK_WORDS
        return found[own, np.arange(len(scores)) - begin[own]], bounds


def train_language_model(texts: list[str], languages: list[str], seed: int = 7) -> LanguageModel:
    """Fit the field on sequences of words that switch between the languages of labelled texts.

    Pieces of 5 to 40 words of different texts are put together, so that the
    transitions learn both to stay and to change.  Without a word to learn from,
    the model knows no language.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    raw, starts, ends, bounds = word_spans([letters(t) for t in texts])
    if not len(starts):
        nothing = np.zeros((0, 0), dtype=np.float32)
        return LanguageModel([], nothing, np.zeros(0, dtype=np.uint64), nothing, nothing, nothing)
    labels = np.repeat([names.index(x) for x in languages], np.diff(bounds))
    hashes = span_hashes(raw, starts, ends)

    listed: dict[int, np.ndarray] = {}
    for k in range(len(names)):
        words, counts = np.unique(hashes[labels == k], return_counts=True)
        for word in words[np.argsort(-counts, kind="stable")[:LEXICON_WORDS]]:
            listed.setdefault(int(word), np.zeros(len(names), dtype=np.float32))[k] = 1
    lexicon = np.array(sorted(listed), dtype=np.uint64)
    model = LanguageModel(
        names,
        np.zeros((BUCKETS, len(names)), dtype=np.float32),
        lexicon,
        np.array([listed[int(w)] for w in lexicon], dtype=np.float32),
        np.zeros((len(names), len(names)), dtype=np.float32),
        np.zeros((len(names), len(names)), dtype=np.float32),
    )

    buckets = [gram_buckets(raw, n) for n in GRAMS]
    members = model.members(hashes)
    by_language = [np.flatnonzero(np.diff(bounds) * (np.array(languages) == name)) for name in names]
    present = [texts_of for texts_of in by_language if len(texts_of)]
    sums = {"grams": np.full_like(model.grams, 1e-2), "listed": np.full_like(model.listed_weights, 1e-2), "moves": np.full_like(model.transitions, 1e-2)}

    def step(name: str, weights: np.ndarray, slope: np.ndarray) -> None:
        sums[name] += slope * slope
        weights += 0.2 * slope / np.sqrt(sums[name])

    batch = 64
    for _ in range(-(-TRAINING_SEQUENCES // batch)):
        rows = np.full((batch, BLOCK_WORDS), -1, dtype=np.int64)
        for row in rows:
            at = 0
            while at < BLOCK_WORDS:
                text = rng.choice(present[rng.integers(len(present))])
                have = bounds[text + 1] - bounds[text]
                size = int(min(rng.integers(5, 41), have, BLOCK_WORDS - at))
                lo = bounds[text] + rng.integers(have - size + 1)
                row[at : at + size] = np.arange(lo, lo + size)
                at += size
        words = rows.ravel()
        spans = ends[words] - starts[words] + 1
        spots = np.repeat(starts[words] - 1 - np.concatenate(([0], np.cumsum(spans)[:-1])), spans) + np.arange(spans.sum())
        owner = np.repeat(np.arange(len(words)), spans)
        scores = members[words] @ model.listed_weights
        picked = [b[spots] for b in buckets]
        each = sum(model.grams[p] for p in picked)
        scores += np.add.reduceat(each, np.concatenate(([0], np.cumsum(spans)[:-1])), axis=0)
        truth = np.eye(len(names), dtype=np.float32)[labels[words]]
        shape = (batch, BLOCK_WORDS, -1)
        found, moves = marginals(scores.reshape(shape), np.ones(shape[:2], dtype=bool), model.transitions)
        error = (truth - found.reshape(len(words), -1)) / batch
        slope = np.zeros_like(model.grams)
        for k in range(len(names)):
            weight = error[owner, k]
            for p in picked:
                slope[:, k] += np.bincount(p, weight, BUCKETS)
        slope[0] = 0
        step("grams", model.grams, slope)
        step("listed", model.listed_weights, members[words].T @ error)
        own = truth.reshape(shape)
        seen = np.einsum("bti,btj->ij", own[:, :-1], own[:, 1:])
        step("moves", model.transitions, ((seen - moves) / batch).astype(np.float32))
    return model


def fit_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_rows: int = 3000
) -> LanguageModel:
    """Fit a model on at most ``max_rows`` labelled rows, which are collected for it."""
    return train_language_model(*labelled_sample(labelled, id_col, text_col, lang_col, max_rows))


_LABELLED_FIELDS = "lang:string,score:double,spans:array<struct<first_word:int,n_words:int,lang:string>>"


def _labelled(field: LanguageModel, texts: list[bytes]) -> pa.StructArray:
    names = pa.array([*field.languages, UNDETERMINED])
    found, bounds = field.label(texts)
    counts = np.diff(bounds)
    sums = np.concatenate((np.zeros((1, found.shape[1])), np.cumsum(found, axis=0, dtype=np.float64)))
    means = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(counts, 1)[:, None]
    best = np.where(counts > 0, means.argmax(axis=1), len(field.languages))
    label = found.argmax(axis=1)
    fresh = np.ones(len(label), dtype=bool)
    fresh[1:] = label[1:] != label[:-1]
    fresh[bounds[:-1][counts > 0]] = True
    runs = np.flatnonzero(fresh)
    spans = pa.StructArray.from_arrays(
        [
            pa.array(runs - np.repeat(bounds[:-1], counts)[runs], pa.int32()),
            pa.array(np.diff(np.append(runs, len(label))), pa.int32()),
            names.take(pa.array(label[runs])),
        ],
        names=["first_word", "n_words", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            names.take(pa.array(best)),
            pa.array(np.clip(means.max(axis=1), 0, 1)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(runs, bounds), pa.int32()), spans),
        ],
        names=["lang", "score", "spans"],
    )


def text_language(spark: SparkSession, model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function: a text's main language and its stretches of words in each language.

    Gives a struct of ``lang`` (the language with the highest mean word
    probability, ties to the first by name), ``score`` (that mean) and
    ``spans``, runs of words with one language; words are runs of letters,
    counted from 0.  Null texts and those without a letter are ``und`` with
    score 0 and no spans, as are all texts for a model that knows no language.
    """
    if not model.languages:
        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.array().alias("spans"))
        return lambda text: unknown.cast(f"struct<{_LABELLED_FIELDS}>")
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(f"struct<{_LABELLED_FIELDS}>")
    def label(column: pa.Array) -> pa.Array:
        parts = [_labelled(shared.value, [letters(t) for t in column[lo:hi].to_pylist()]) for lo, hi in column_slices(column, SLICE_BYTES)]
        return pa.concat_arrays(parts or [_labelled(shared.value, [])])

    return label
