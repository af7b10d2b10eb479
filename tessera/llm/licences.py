"""Licences of files: notices by TF-IDF likeness to templates, others from the nearest directory above.

A notice may run over several lines or stand within a long one, so each template
is compared with every run of as many words.  Common words weigh less, by the
number of files that have them.  SPDX tags are read as they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.licence_notices import NOTICES
from tessera.llm.words import binary_column, span_hashes, text_slices
from tessera.sources.workspace import stored

LICENCE_FILES = r"(?i)^(licen[sc]e|copying|unlicense)(\.[a-z]+)?$"
# Words in fewer files than this share weigh as much as one in so many.
RARE = 0.001

_ID = rb"\(*[a-z0-9][a-z0-9.+-]*\)*"
_TAG = re.compile(rb"(?i)spdx-licen[sc]e-identifier:[ \t]*(" + _ID + rb"(?:[ \t]+(?:and|or|with)[ \t]+" + _ID + rb")*)")
_NO_LICENCE = {"none", "noassertion"}

_IS_DIGIT = np.zeros(256, dtype=bool)
_IS_DIGIT[ord("0") : ord("9") + 1] = True
_IS_WORD = _IS_DIGIT.copy()
_IS_WORD[ord("a") : ord("z") + 1] = True


def notice_words(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts, and the bounds of each text among them.

    Words are runs of ASCII letters and digits in lower case.  "Licence" is
    spelled with an s, and the v of a version is left out: GPLv3 is GPL 3.
    """
    parts = [(t or b"").lower().replace(b"licence", b"license") for t in texts]
    raw = np.frombuffer(b" ".join([b"", *parts, b""]), dtype=np.uint8)
    inside = _IS_WORD[raw]
    inside[:-1] &= ~((raw[:-1] == ord("v")) & _IS_DIGIT[raw[1:]])
    edges = np.flatnonzero(np.diff(inside.view(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    lengths = np.fromiter((len(t) + 1 for t in parts), dtype=np.int64, count=len(parts))
    return span_hashes(raw, starts, ends), np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))) + 1)


def tagged_licence(text: bytes | None, names: dict[str, str]) -> str | None:
    """The licence or expression of a text's first SPDX tag that names one; ``names`` has identifiers by lower case.

    Whether later versions are allowed is left out, as notices are told apart by licence only.
    """
    for tag in _TAG.finditer(text or b""):
        found = re.sub(r"(?i)(-only|-or-later|\+)(?=$|[\s)])", "", tag[1].decode().rstrip(".-"))
        if found.lower() not in _NO_LICENCE:
            found = re.sub(r"(?i)(?<=\s)(and|or|with)(?=\s)", lambda m: m[0].upper(), found)
            return re.sub(r"[^\s()]+", lambda m: names.get(m[0].lower(), m[0]), found)
    return None


class Templates:
    """Notices as unit TF-IDF vectors, to be looked for in texts."""

    def __init__(self, notices: Sequence[tuple[str, str]], words: np.ndarray, files: np.ndarray, n_files: int):
        """``words`` are the sorted hashes of common words, each in so many of the ``n_files`` files."""
        self.words = words
        # The last weight is that of all other words.
        spread = np.maximum(np.append(files, 0), max(1.0, n_files * RARE))
        self.idf = np.log((1 + n_files) / (1 + np.minimum(spread, n_files))) + 1
        self.names = {licence.lower(): licence for licence, _ in notices}
        self.templates = []
        hashes, bounds = notice_words([text.encode() for _, text in notices])
        self.terms = np.unique(hashes)
        for (licence, text), lo, hi in zip(notices, bounds[:-1], bounds[1:]):
            terms, counts = np.unique(hashes[lo:hi], return_counts=True)
            values = counts * self.weights(terms)
            norm = np.sqrt((values**2).sum())
            vector = np.zeros(len(self.terms) + 1)
            vector[np.searchsorted(self.terms, terms)] = values / norm
            needed = np.unique(notice_words([" ".join(re.findall(r"{(.*?)}", text, re.S)).encode()])[0])
            self.templates.append((licence, int(hi - lo), norm, vector, np.searchsorted(self.terms, needed)))

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        return self.idf[_places(self.words, hashes)]

    def find(self, texts: Sequence[bytes | None], threshold: float) -> list[tuple[str | None, float | None, float]]:
        """The licence, similarity and weight of the weightiest notice of each text."""
        hashes, bounds = notice_words(texts)
        places, idf = _places(self.terms, hashes), self.weights(hashes)
        has = np.zeros((len(texts), len(self.terms) + 1), dtype=bool)
        has[np.repeat(np.arange(len(texts)), np.diff(bounds)), places] = True
        best = [(0.0, "", None)] * len(texts)
        for licence, size, norm, vector, needed in self.templates:
            for i in np.flatnonzero(has[:, needed].all(axis=1) & (np.diff(bounds) > 0)):
                part = slice(bounds[i], bounds[i + 1])
                similarity = round(_likeness(hashes[part], places[part], idf[part], size, vector, needed, threshold), 9)
                if similarity >= threshold:
                    # A long notice says more than a shorter one that it contains.
                    best[i] = min(best[i], (-norm * similarity**2, licence, similarity))
        found = [(licence or None, similarity, -order) for order, licence, similarity in best]
        tags = [tagged_licence(text, self.names) for text in texts]
        return [(tag, 1.0, np.inf) if tag else notice for tag, notice in zip(tags, found)]


def _places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands among the sorted known ones; one past the end for others."""
    if not len(known):
        return np.zeros(len(hashes), dtype=np.int64)
    places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[places] == hashes, places, len(known))


def _likeness(hashes, places, idf, size, vector, needed, threshold) -> float:
    """The highest cosine of a template and a run of as many words that has all needed ones, or 0 if under the threshold."""
    size = min(size, len(hashes))
    products = _run_sums(idf * vector[places], size)
    # A word that repeats makes a run's vector longer than this, so no cosine is higher.
    if not (products >= (threshold - 1e-9) * np.sqrt(_run_sums(idf**2, size))).any():
        return 0.0
    whole = np.ones(len(products), dtype=bool)
    for term in needed:
        whole &= _run_sums((places == term).astype(np.int64), size) > 0
    if not whole.any():
        return 0.0
    return float((products[whole] / np.sqrt(_squared_lengths(hashes, idf, size)[whole])).max())


def _run_sums(values: np.ndarray, size: int) -> np.ndarray:
    """The sum of every run of ``size`` values."""
    sums = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    return sums[size:] - sums[:-size]


def _squared_lengths(hashes: np.ndarray, idf: np.ndarray, size: int) -> np.ndarray:
    """The squared length of the TF-IDF vector of every run of ``size`` words."""
    n = len(hashes)
    words, at = np.unique(hashes, return_inverse=True)[1] * (n + 1), np.arange(n)
    seen = np.sort(words + at)

    def count(i: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """How often word ``i`` stands from ``lo`` up to ``hi``."""
        return np.searchsorted(seen, words[i] + hi) - np.searchsorted(seen, words[i] + lo)

    # A word that occurs c times adds c * c, so its c-th occurrence adds 2 * c - 1.
    start, out, new = at[:size], at[: n - size], at[size:]
    whole = ((2 * count(start, 0, start + 1) - 1) * idf[start] ** 2).sum()
    lost = (2 * count(out, out, out + size) - 1) * idf[out] ** 2
    gained = (2 * count(new, new - size + 1, new + 1) - 1) * idf[new] ** 2
    return whole + np.concatenate(([0.0], np.cumsum(gained - lost)))


def _words_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch each word stands."""
    for batch in batches:
        texts = binary_column(batch["text"])
        for lo, hi in text_slices(texts):
            hashes, bounds = notice_words(texts[lo:hi])
            once = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            words, files = np.unique(np.concatenate(once), return_counts=True)
            yield pa.record_batch({"word": pa.array(words.view(np.int64)), "files": pa.array(files, pa.int64())})


def _notices_of_files(templates: Templates, threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary_column(batch["text"])
            found = [row for lo, hi in text_slices(texts) for row in templates.find(texts[lo:hi], threshold)]
            licences, similarities, weights = zip(*found) if found else ((), (), ())
            yield pa.record_batch(
                {
                    "path": batch["path"],
                    "licence": pa.array(licences, pa.string()),
                    "similarity": pa.array(similarities, pa.float64()),
                    "weight": pa.array(weights, pa.float64()),
                }
            )

    return run


def directories_above(path: Column) -> Column:
    """Every directory that holds a path, up to the root, which is the empty text."""
    steps = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.array_join(F.slice(steps, 1, n), "/"))


def file_licences(
    files: DataFrame,
    path_col: str = "path",
    text_col: str = "text",
    notices: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.6,
) -> DataFrame:
    """The licence of each file: its own notice's, or that of the nearest directory with a licence file.

    Returns one row per distinct path: ``path``, ``licence``, ``similarity`` to
    the template (of the notice that decided), and ``found_in``, the path of the
    file with that notice.  All three are null where neither exists.  A notice
    may stand anywhere in a text.  An SPDX tag decides before all others, then
    the notice that has most in common with its template; ties go to the licence
    that comes first by name.  Null and empty texts have no notice; rows without
    a path are left out, and rows that repeat one are one file.
    """
    named = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).where("path is not null")
    n_files = named.count()
    common = (
        named.select("text")
        .mapInArrow(_words_of_files, "word long, files long")
        .groupBy("word")
        .agg(F.sum("files").alias("files"))
        .where(F.col("files") > max(1.0, n_files * RARE))
        .toArrow()
    )
    words = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    templates = Templates(notices or NOTICES, words[order], common["files"].to_numpy()[order], n_files)
    notice = (
        named.mapInArrow(_notices_of_files(templates, threshold), "path string, licence string, similarity double, weight double")
        .groupBy("path")
        .agg(F.min(F.struct((-F.col("weight")).alias("order"), "licence", "similarity")).alias("best"))
        .select("path", F.col("best.licence").alias("own_licence"), F.col("best.similarity").alias("own_similarity"))
    )
    notice = stored(notice, "licence_notices")
    own = notice.where("own_licence is not null")

    parted = own.withColumn("name", F.element_at(F.split("path", "/"), -1)).where(F.col("name").rlike(LICENCE_FILES))
    covering = parted.select(
        F.element_at(directories_above(F.col("path")), -1).alias("directory"), "path", "own_licence", "own_similarity"
    ).groupBy("directory").agg(F.min(F.struct("path", "own_licence", "own_similarity")).alias("cover"))
    paths = notice.select("path")
    inherited = (
        paths.join(own, "path", "left_anti")
        .select("path", F.explode(directories_above(F.col("path"))).alias("directory"))
        .join(covering, "directory")
        .groupBy("path")
        .agg(F.max(F.struct(F.length("directory").alias("depth"), "cover")).alias("nearest"))
        .select("path", "nearest.cover")
    )
    return (
        paths.join(own, "path", "left")
        .join(inherited, "path", "left")
        .select(
            "path",
            F.coalesce("own_licence", "cover.own_licence").alias("licence"),
            F.coalesce("own_similarity", "cover.own_similarity").alias("similarity"),
            F.when(F.col("own_licence").isNotNull(), F.col("path")).otherwise(F.col("cover.path")).alias("found_in"),
        )
    )
