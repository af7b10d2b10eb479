"""Text quality by pooled word vectors and a small neural network.

Random indexing gives each word a fixed sparse random vector, and a word's
meaning is the sum of those of its neighbours.  A document is the mean of its
words' vectors; a two-layer network turns it into a probability, whose
temperature is set on rows that the network hasn't learned from.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.samples import labelled_sample
from tessera.llm.words import binary_column, column_slices, span_hashes, word_spans

DIMENSIONS = 64
VOCABULARY = 20_000
SHAPES = 4096
HIDDEN = 32
CHUNK_WORDS = 50_000

# Byte classes for word shapes: letters by case, digits, others as they are.
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[ord("A") : ord("Z") + 1] = 1
_SHAPE[ord("a") : ord("z") + 1] = 2
_SHAPE[0x80:] = 2
_SHAPE[ord("0") : ord("9") + 1] = 3


def word_ids(texts: list[bytes | None], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row number for every word, and each text's bounds among them.

    Words of the vocabulary have their place there.  Others go by their shape:
    the classes of their first and last three bytes.  A word that repeats the
    one before it has a row of its own.
    """
    raw, starts, ends, bounds = word_spans(texts)
    hashes = span_hashes(raw, starts, ends)
    shape = _SHAPE[raw[starts]]
    for back in (1, 2, 3):
        shape = shape * np.uint64(257) + _SHAPE[raw[np.maximum(ends - back, starts)]]
    ids = (shape * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)).astype(np.int64)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        ids = np.where(vocabulary[at] == hashes, SHAPES + 1 + at, ids)
    again = np.zeros(len(ids), dtype=bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[bounds[:-1][bounds[:-1] < len(ids)]] = False
    ids[again] = SHAPES
    return ids, bounds


def summed(rows: np.ndarray, keys: np.ndarray, out: np.ndarray) -> None:
    """Add ``rows`` to the places of ``out`` that their keys name; equal keys stand together."""
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    out[keys[first]] += np.add.reduceat(rows, first, axis=0)


def pooled(vectors: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words, and how many words it has on a log scale."""
    counts = np.diff(bounds)
    out = np.zeros((len(counts), vectors.shape[1] + 1), dtype=np.float32)
    text = np.repeat(np.arange(len(counts)), counts)
    for lo in range(0, len(ids), CHUNK_WORDS):
        part = slice(lo, lo + CHUNK_WORDS)
        summed(vectors[ids[part]], text[part], out[:, :-1])
    out[:, :-1] /= np.maximum(counts, 1)[:, None]
    out[:, -1] = np.log1p(counts) / 10
    return out


@dataclass
class QualityModel:
    vocabulary: np.ndarray
    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((features - self.center) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """The calibrated probability that each text is good."""
        z = self.logits(pooled(self.vectors, *word_ids(texts, self.vocabulary))) / self.temperature
        return 1 / (1 + np.exp(-np.clip(z.astype(np.float64), -60, 60)))


def word_vectors(ids: np.ndarray, bounds: np.ndarray, rows: int, rng: np.random.Generator, reach: int = 2) -> np.ndarray:
    """Sum the random index vectors of the words up to ``reach`` places around each word."""
    index = rng.choice([-1, 0, 0, 0, 1], (rows, DIMENSIONS)).astype(np.float32)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out = np.zeros((rows, DIMENSIONS), dtype=np.float32)
    for lo in range(0, len(ids), CHUNK_WORDS):
        here = np.arange(lo, min(lo + CHUNK_WORDS, len(ids)))
        around = np.zeros((len(here), DIMENSIONS), dtype=np.float32)
        for away in (*range(-reach, 0), *range(1, reach + 1)):
            there = np.clip(here + away, 0, len(ids) - 1)
            around += index[ids[there]] * ((text[there] == text[here]) & (there != here))[:, None]
        order = np.argsort(ids[here], kind="stable")
        summed(around[order], ids[here][order], out)
    # A word without neighbours keeps its own index vector.
    length = np.linalg.norm(out, axis=1, keepdims=True)
    out = np.where(length > 0, out / np.maximum(length, 1e-9), 0) + index / np.linalg.norm(index, axis=1, keepdims=True)
    return out.astype(np.float32)


def train_quality_model(texts: list[str], labels: list[int], seed: int = 5, epochs: int = 60) -> QualityModel:
    """Fit vectors, network and temperature; every fifth text only sets the temperature.

    Without texts to learn from, every text is as likely good as not.
    """
    if not texts:
        vectors = np.zeros((SHAPES + 1, DIMENSIONS), dtype=np.float32)
        layers = [np.zeros(shape, dtype=np.float32) for shape in ((DIMENSIONS + 1, HIDDEN), HIDDEN, (HIDDEN, 1), 1)]
        return QualityModel(np.zeros(0, dtype=np.uint64), vectors, np.zeros(1), np.ones(1), layers)
    rng = np.random.default_rng(seed)
    raw_texts = [t.encode("utf-8", "replace") for t in texts]
    raw, starts, ends, _ = word_spans(raw_texts)
    words, counts = np.unique(span_hashes(raw, starts, ends), return_counts=True)
    vocabulary = np.sort(words[np.argsort(-counts, kind="stable")[:VOCABULARY]][: int((counts > 2).sum())])
    ids, bounds = word_ids(raw_texts, vocabulary)
    vectors = word_vectors(ids, bounds, SHAPES + 1 + len(vocabulary), rng)
    x, y = pooled(vectors, ids, bounds), np.array(labels, dtype=np.float32)
    held = np.arange(len(y)) % 5 == 4
    if not held.any():
        held[:] = True
    learn = ~held if (~held).any() else held
    center, scale = x[learn].mean(axis=0), x[learn].std(axis=0) + 1e-3
    width = x.shape[1]
    layers = [
        (rng.standard_normal((width, HIDDEN)) * np.sqrt(2 / width)).astype(np.float32),
        np.zeros(HIDDEN, dtype=np.float32),
        (rng.standard_normal((HIDDEN, 1)) * np.sqrt(2 / HIDDEN)).astype(np.float32),
        np.zeros(1, dtype=np.float32),
    ]
    model = QualityModel(vocabulary, vectors, center, scale, layers)
    first, second = ([np.zeros_like(w) for w in layers] for _ in range(2))
    inputs, wanted, steps = (x[learn] - center) / scale, y[learn], 0
    for _ in range(epochs):
        order = rng.permutation(len(wanted))
        for lo in range(0, len(order), 64):
            part = order[lo : lo + 64]
            w1, b1, w2, b2 = layers
            hidden = np.maximum(inputs[part] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -60, 60))) - wanted[part, None]) / len(part)
            back = error @ w2.T * (hidden > 0)
            slopes = [inputs[part].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(axis=0)]
            steps += 1
            for w, m, v, slope in zip(layers, first, second, slopes):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                w -= 2e-3 * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
    z = model.logits(x[held])
    choices = np.exp(np.linspace(-1.5, 2.5, 81))
    losses = [np.mean(np.logaddexp(0, np.where(y[held] > 0, -z, z) / t)) for t in choices]
    model.temperature = float(choices[int(np.argmin(losses))])
    return model


def fit_quality_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = 3000
) -> QualityModel:
    """Fit a model on at most ``max_rows`` labelled rows, which are collected for it."""
    return train_quality_model(*labelled_sample(labelled, id_col, text_col, label_col, max_rows))


def quality_score(spark: SparkSession, model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function: the probability from 0 to 1 that a text is good.

    Null, empty and blank texts have the score that the model gives to no words.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [shared.value.score(binary_column(column[lo:hi])) for lo, hi in column_slices(column)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score
