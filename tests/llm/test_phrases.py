"""Phrases against counting every run of words."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import phrases as phrases_module
from tessera.llm.phrases import Pieces, collocations

RNG = np.random.default_rng(8)


def collocations_by_hand(rows, least, top):
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        many = {p: c for p, c in f.items() if c >= least and len(p) > 1}
        inside = {q[i : i + k] for q, c in many.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if c >= f[q[i : i + k]]}
        found = []
        for p, a in many.items():
            if p not in inside:
                score, cut = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def test_phrases_match_counting_all_runs_of_words(spark):
    words = np.array(["the", "The", "of", "kalo", "mira", "été", "x y", "a|b", "rare", *[f"w{i}" for i in range(300)]])
    share = np.array([30, 5, 20, 15, 15, 10, 5, 5, 1, *[0.3] * 300])
    rows = [(None, "en"), ("", None), (" \t\n.;", "en"), ("one", "xx"), ("a" * 70_000, "en")]
    for i in range(300):
        text = RNG.choice(words, RNG.integers(1, 120), p=share / share.sum())
        ends = RNG.choice([" ", "  ", "\t", ", ", ".", "\r\n", " : "], len(text), p=[0.8, 0.04, 0.03, 0.04, 0.03, 0.03, 0.03])
        fixed = " of the mira kalo été." if i % 3 else " Of The mira"
        rows.append(("".join(a for pair in zip(text, ends) for a in pair) + fixed, [None, "en", "de at"][i % 3]))
    docs = spark.createDataFrame([(t, x, 1, "p") for t, x in rows], "text string, lang string, n int, phrase string").repartition(3)
    for least, top in ((10, 2000), (25, 7)):
        found = sorted(tuple(r) for r in collocations(docs, least=least, top=top).collect())
        assert found == collocations_by_hand(rows, least, top)


def test_no_rows_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_texts_of_many_phrases_are_joined_in_little_memory():
    pieces = Pieces([b"alpha beta gamma delta " * 100_000], ["en"])
    first = np.arange(len(pieces.hashes) - 4)
    tracemalloc.start()
    found = pieces.phrases(first, np.full(len(first), 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(first)
    assert found[0].as_py() == "alpha beta gamma delta alpha"
    assert found[len(first) - 1].as_py() == "delta alpha beta gamma delta"
    assert peak < 10 * found.nbytes


def _every_bit():
    return SimpleNamespace(value=np.full(phrases_module.SLOTS // 64, -1, dtype=np.int64).view(np.uint64))


@pytest.mark.parametrize("step", ["words", "pairs", "longest phrases"])
def test_counting_takes_little_memory_beside_the_texts(step):
    text = "alpha beta gamma delta " * 100
    batch = pa.RecordBatch.from_arrays([pa.array([text] * 5_000), pa.array(["en"] * 5_000)], names=["text", "lang"])
    count = {
        "words": phrases_module._word_counts,
        "pairs": phrases_module._pair_counts(_every_bit()),
        "longest phrases": phrases_module._longest_phrases(_every_bit(), 5),
    }[step]
    tracemalloc.start()
    found = pa.Table.from_batches(count(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(found["n"].to_pylist()) == 5_000 * (399 if step == "pairs" else 400) - (5_000 if step == "longest phrases" else 0)
    assert peak < 4 * batch.nbytes


def test_counts_are_added_up_over_many_batches(monkeypatch):
    monkeypatch.setattr(phrases_module, "ROWS_AT_ONCE", 64)
    monkeypatch.setattr(phrases_module, "ROWS_A_BATCH", 10)
    few = [pa.RecordBatch.from_pydict({"key": list(range(20)), "n": [1] * 20}) for _ in range(50)]
    found = list(phrases_module._added_up(iter(few), ["key"]))
    assert sorted((row["key"], row["n"]) for b in found for row in b.to_pylist()) == [(key, 50) for key in range(20)]
    assert max(b.num_rows for b in found) <= 10
    many = [pa.RecordBatch.from_pydict({"key": list(range(at, at + 20)), "n": [1] * 20}) for at in range(0, 1000, 10)]
    sums = Counter()
    for b in phrases_module._added_up(iter(many), ["key"]):
        for row in b.to_pylist():
            sums[row["key"]] += row["n"]
    assert sums == Counter(key for at in range(0, 1000, 10) for key in range(at, at + 20))
