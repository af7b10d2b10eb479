"""Removal of repeated byte strings against a search through all windows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tessera.llm.repeats import remove_repeats, repeated_windows

RNG = np.random.default_rng(4)


def noise(n: int, letters: str = "abcdefgh é\n") -> str:
    return "".join(RNG.choice(list(letters), n))


def removed_by_hand(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = np.zeros(len(t) + 2, dtype=bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        out.append((len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()), bytes(b for b, g in zip(t, gone[1:]) if not g)))
    return out


def odd_texts():
    passage, other = noise(300), noise(90)
    texts = [None, "", "short", "short", passage, passage, other, "-" * 700, "ab" * 300, "\0" * 250, "\0" * 250 + "x", noise(90) + other]
    texts += [noise(RNG.integers(0, 200)) + passage + noise(RNG.integers(0, 200)) for _ in range(30)]
    for _ in range(20):  # near copies with single changes
        at = RNG.integers(0, 290)
        texts.append(passage[:at] + "X" + passage[at + 1 :] + noise(20, "xy"))
    return texts + [noise(120) + passage[40:] + passage[:260] + passage, noise(3000) * 2]


@pytest.mark.parametrize("group_bytes", [4 << 20, 600])
def test_removal_matches_all_windows(spark, group_bytes):
    texts = odd_texts()
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, anchor string").repartition(5)
    found = {r.id: tuple(r)[1:] for r in remove_repeats(docs, length=80, group_bytes=group_bytes).collect()}
    for i, wanted in enumerate(removed_by_hand(texts, 80)):
        n, removed, spans, kept = found[i]
        assert (n, removed, spans, bytes(kept)) == wanted, i
    assert len(found) == len(texts)


def test_null_and_repeated_ids_and_no_rows(spark):
    a, b, c = noise(400), noise(400), noise(400)
    docs = spark.createDataFrame([(1, a), (1, b), (None, c), (2, b), (None, b), (3, a[:100])], "doc_id long, text string")
    found = sorted((r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect())
    size = {x: len(x.encode()) for x in (a, b, c, a[:100])}
    assert found == sorted([(size[a], 0), *[(size[b], size[b])] * 3, (size[c], 0), (size[a[:100]], 0)])
    assert remove_repeats(docs.limit(0)).count() == 0


def test_suffix_array_finds_what_counting_finds():
    strings = [noise(n, "ab").encode() for n in RNG.integers(0, 60, 80)] + [b"a" * 50, b"\0" * 30, b"\xff" * 9]
    seen = Counter(s[i : i + 8] for s in strings for i in range(len(s) - 7))
    for s, again in zip(strings, repeated_windows(strings, 8)):
        assert list(again) == [seen[s[i : i + 8]] > 1 for i in range(len(s) - 7)]
