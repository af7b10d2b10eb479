"""Benchmark passages in made-up documents, against a comparison of all windows with all items."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tessera.llm.contamination import contaminated_passages


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def all_windows(texts: list[str], items: list[str]) -> dict:
    """The best similarity of each document and item over all windows of the item's size, and where.

    Of equally good windows the first that begins inside the passage counts.
    """
    found = {}
    for i, text in enumerate(texts):
        words, cut = text.split(), {}
        for k, item in enumerate(items):
            size, wanted = len(item.split()), shingles(item.split())
            if size not in cut:
                cut[size] = [(at, shingles(words[at : at + size])) for at in range(len(words))]
            alike = [
                ((window & wanted).total() / (window | wanted).total(), next(iter(window)) in wanted, -at)
                for at, window in cut[size]
                if window.keys() & wanted.keys()
            ]
            if alike and max(alike)[0] >= 0.8:
                found[i, k] = max(alike)[0], -max(alike)[2]
    return found


def test_passages_match_comparing_all_windows(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)]
    opening = "what is the right answer to this question".split()
    items = [[*(opening if i % 3 == 0 else []), *rng.choice(vocabulary, rng.integers(14, 70))] for i in range(30)]
    items += [["solitary"], ["two", "together"], ["never", "in", "texts"], "four words in row".split()]
    texts = []
    for i in range(90):
        item = list(items[i % 30])
        for _ in range(rng.integers(0, 3)):  # words lost at either end or changed inside
            how, n = rng.integers(3), rng.integers(1, 4)
            if how < 2:
                item = item[n:] if how else item[:-n]
            else:
                item[rng.integers(len(item))] = "other"
        lead, tail = (list(rng.choice(vocabulary, rng.integers(0, 40))) for _ in range(2))
        texts.append(" ".join([*lead, *item, *tail]))
    texts += ["so solitary a word", "two together", "two apart together", "four words in a row", "the four words in row", ""]
    items = [" ".join(item) for item in items]
    expected = all_windows(texts, items)
    near_the_limit = [alike for alike, _ in expected.values() if alike < 0.85]
    assert len(near_the_limit) > 5

    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.id, r.item_id): (r.similarity, r.first_word) for r in contaminated_passages(docs, benchmark).collect()}
    assert found.keys() == expected.keys()
    assert all(found[pair] == (pytest.approx(alike), at) for pair, (alike, at) in expected.items())


def test_empty_documents_have_no_passages(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert contaminated_passages(docs, benchmark).collect() == []
