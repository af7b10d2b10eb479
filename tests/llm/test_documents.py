"""Document jobs on small made-up rows, each against a plain version or an exact round trip."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import queries
from tessera.llm.backoff import BACKOFF, _group_sums, backoff_scores
from tessera.llm.components import connected_components
from tessera.llm.contamination import contaminated_passages
from tessera.llm.licence_notices import NOTICES
from tessera.llm.licences import file_licences
from tessera.llm.near_duplicates import _block_links, low_bit_fields, minima, near_duplicates
from tessera.llm.packing import OpenSequences, cut, pack_documents
from tessera.llm.sharding import assign_shards
from tessera.llm.token_counts import UnigramPieces, count_tokens
from tessera.llm.words import span_hashes, word_spans

RNG = np.random.default_rng(1)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "po", "si", "vu", "zé", "x")]


def words(n: int) -> list[str]:
    return list(RNG.choice(WORDS, n))


def docs_of(spark, texts):
    """Documents with extra columns that carry names used inside the jobs."""
    rows = [(i, t, "x", i, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_words int, shard string")


ODD = [None, "", " \n\t ", "one", "one", "two words", "a" * 50_000, "é ß 漢字 🙂", "line\r\nline\x0bend"]


def test_words_are_hashed_in_little_memory():
    raw, starts, ends, _ = word_spans([b"alpha beta gamma delta " * 200_000])
    span_hashes(raw, starts[:1], ends[:1])  # sets up the powers, which stay
    tracemalloc.start()
    found = span_hashes(raw, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(found)) == 4
    assert peak < 2 * found.nbytes


def test_near_duplicates_match_all_pairs(spark):
    texts = list(ODD)
    for _ in range(6):
        base = words(120)
        texts.append(" ".join(base))
        for _ in range(12):
            changed = list(base)
            for at in RNG.choice(120, RNG.integers(0, 12), replace=False):
                changed[at] = f"new{RNG.integers(10_000)}"
            texts.append(" ".join(changed).upper())
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates(docs_of(spark, texts), shingle_words=2).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_a_block_links_each_set_once_to_every_other_component():
    base = RNG.integers(1, 1 << 63, 400, dtype=np.uint64)
    sets = [np.unique(np.concatenate((base[k:], RNG.integers(1, 1 << 63, k, dtype=np.uint64)))) for k in range(0, 90, 3)]
    component = [i % 4 for i in range(len(sets))]
    rows = pa.table(
        {
            "id": range(len(sets)),
            "component": component,
            "fields": [low_bit_fields(minima(s)).tolist() for s in sets],
            "found": [s.tobytes() for s in sets],
        }
    )
    expected = set()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            common = len(np.intersect1d(a, b))
            if component[i] != component[j] and common * 100 >= 80 * (len(a) + len(b) - common):
                expected.add((i, component[j]))
    found = _block_links(80)(rows, rows).to_pylist()
    assert sorted((r["a"], component[r["b"]]) for r in found) == sorted(expected)
    assert 0 < len(expected) < 3 * len(sets)
    assert _block_links(80)(rows, rows.slice(0, 0)).num_rows == 0


def test_near_duplicates_of_no_rows_and_null_ids(spark):
    docs = docs_of(spark, ["same text here"] * 3)
    assert near_duplicates(docs.where("false")).count() == 0
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    assert sorted(str(r.component_id) for r in near_duplicates(unnamed).collect()) == ["1", "1", "None"]


def test_components_of_a_long_chain(spark):
    order = RNG.permutation(60).tolist()
    links = spark.createDataFrame([*zip(order, order[1:]), (70, 71), (71, 71), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(60)} | {70: 70, 71: 70}


def test_leaks_are_found_in_place_and_clean_texts_left_alone(spark):
    items = [" ".join(f"{w}{i}" for w in words(n)) for i, n in enumerate((20, 45, 60))]
    near = items[2].split()
    near[-1] = "changed"
    texts = [*ODD, " ".join(words(300)), f"lead in {items[0].upper()}, end", items[1], " ".join([*words(9), *near])]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short"), (10, "")], "item_id long, text string")
    found = {(r.id, r.item_id): (r.first_word, r.similarity) for r in contaminated_passages(docs_of(spark, texts), benchmark).collect()}
    n = len(ODD)
    assert set(found) == {(n + 1, 0), (n + 2, 1), (n + 3, 2)}
    assert found[n + 1, 0] == (2, 1.0) and found[n + 2, 1] == (0, 1.0)
    assert found[n + 3, 2] == (9, pytest.approx(55 / 57))
    assert contaminated_passages(docs_of(spark, texts), benchmark.where("false")).count() == 0


def test_packed_tokens_round_trip(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [*ODD, *(" ".join(words(n)) for n in (5, 700, 3000)), "  two  spaces \n\n and\tgaps ", "can't  3.14!! end "]
    rows = pack_documents(docs_of(spark, texts), f"{folder}/byte_bpe_50k.tiktoken").collect()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.token_ids, dtype="<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 2048 for r in pieces[1:])
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_best_fit_closes_the_fullest_sequence():
    opened = OpenSequences(10, 2)
    assert [opened.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [opened.place(n) for n in (5, 8, 9, 2, 5)] == [(2, 0), (3, 0), (4, 0), (2, 5), (5, 0)]
    assert cut(4100, 2048) == [(0, 4), (4, 2048), (2052, 2048)] and cut(2048, 2048) == [(0, 2048)]


def test_shards_are_numbered_and_only_the_new_one_gains(spark):
    docs = docs_of(spark, [*ODD, *(" ".join(words(3)) for _ in range(3000))])
    rows = assign_shards(docs, weights=(1.0, 1.0, 2.0), groups=16).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    shares = np.bincount([r.shard for r in rows]) / len(rows)
    assert abs(shares - [0.25, 0.25, 0.5]).max() < 0.04
    assert {r.id: r.size for r in rows}[7] == len(ODD[7].encode()) + 1
    with pytest.raises(ValueError):
        assign_shards(docs, weights=(1.0, 0.0))


def test_shared_prefixes_give_the_counts_of_single_searches(spark):
    scores = {p: -float(k + 1) / 3 for k, p in enumerate(("a", "ab", "b", "abc", "c", "bc", "ca", "abca"))}
    found = UnigramPieces(scores).counts(texts := ["abc", "abca", "abcab", "b", "bcx", "", "é", "cab"])

    def best(word: str) -> tuple[float, int]:
        if not word:
            return 0.0, 0
        size = len(word[-1].encode())
        tries = [(best(word[:-1])[0] + (min(scores.values()) - 10) * size, best(word[:-1])[1] + size)]
        for n in range(1, len(word) + 1):
            if word[-n:] in scores:
                score, count = best(word[:-n])
                tries.append((score + scores[word[-n:]], count + 1))
        return max(tries, key=lambda t: t[0])

    assert found == {w: best(w)[1] for w in texts}
    counted = count_tokens(docs_of(spark, ODD), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert [r.n_tokens for r in sorted(counted, key=lambda r: r.id)][:3] == [0, 0, 0]
    assert min(r.n_tokens - r.n_words for r in counted) >= 0


def test_backoff_scores_leave_out_the_document(spark):
    texts = ["a b c", "a b d", "a b", None, " ", "zz"]
    found = {r.id: r.log_score for r in backoff_scores(docs_of(spark, texts)).collect()}
    # Five words elsewhere besides this text's two: a twice, b twice after a, and one zz.
    others = 3 + 3 + 1
    assert found[2] == pytest.approx(np.log(2 / others) + np.log(2 / 2))
    others = 3 + 2 + 1
    assert found[0] == pytest.approx(np.log(2 / others) + np.log(2 / 2) + 2 * np.log(BACKOFF) - np.log(others + 1))
    assert found[3] is None and found[4] is None
    assert backoff_scores(docs_of(spark, texts).where("false")).count() == 0


def test_model_scores_tell_known_triples_from_known_pairs(spark, tmp_path):
    # All pairs of the first and the last text are equally common elsewhere; only the first is known as a whole.
    docs_of(spark, ["a b c", "a b c", "x b d", "a b d"]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.log_score for r in queries.document_model_scores(spark, str(tmp_path)).collect()}
    assert found[0] > found[3] + 0.1


def test_counts_of_ngrams_compress_to_five_bytes_each():
    # A word that never repeats makes every pair and triple a new one, as in most real text.
    text = " ".join(f"w{i}" for i in range(200_000))
    sums = _group_sums(3, 2)((pa.scalar(0),), pa.table({"id": [1], "text": [text]}))
    sent = b"".join(x.as_py() for name in ("grams", "counts") for x in sums[name])
    assert len(pa.compress(sent, codec="lz4_raw", asbytes=True)) < 5 * 3 * 200_000


def test_licences_come_from_the_notice_or_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("lib/COPYING", "first line\nLicensed under the Apache License, Version 2.0."),
        ("lib/deep/er/a.txt", "no notice"),
        ("lib/own.txt", "text\nThis work is licensed under the GNU General Public License, version 3.\ntext"),
        ("src/b.txt", None),
        ("src/c.txt", "my driving license expired"),
        (None, "Released under the MIT License."),
    ]
    found = {r.path: (r.licence, r.found_in) for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "LICENSE": ("MIT", "LICENSE"),
        "lib/COPYING": ("Apache-2.0", "lib/COPYING"),
        "lib/deep/er/a.txt": ("Apache-2.0", "lib/COPYING"),
        "lib/own.txt": ("GPL-3.0", "lib/own.txt"),
        "src/b.txt": ("MIT", "LICENSE"),
        "src/c.txt": ("MIT", "LICENSE"),
    }


def test_licences_of_headers_tags_and_untitled_bodies(spark):
    long_line = " ".join(words(15)) + " Released under the MIT License. " + " ".join(words(15))
    texts = {
        "MIT": long_line,
        "BSD-3-Clause": "BSD 3-Clause License",
        "Apache-2.0": "# SPDX-License-Identifier: Apache-2.0\nimport os",
        "MIT OR Zlib": "/* SPDX-License-Identifier: MIT OR Zlib */",
        "GPL-3.0": """# This program is free software: you can redistribute it and/or modify
            # it under the terms of the GNU General Public License as published by
            # the Free Software Foundation, either version 3 of the License, or
            # (at your option) any later version.""",
        "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
             * License, v. 2.0. If a copy of the MPL was not distributed with this
             * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
        "ISC": """Permission to use, copy, modify, and/or distribute this software for any
            purpose with or without fee is hereby granted, provided that the above
            copyright notice and this permission notice appear in all copies.""",
        None: "Released under the same license",
    }
    # Without its title and its copyright line, this is the MIT licence.
    body = next(text for licence, text in NOTICES if licence == "MIT" and "charge" in text).replace("{", "").replace("}", "")
    files = [(f"{i}.txt", text) for i, text in enumerate([*texts.values(), body])]
    found = {r.path: r.licence for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert [found[path] for path, _ in files] == [*texts, "MIT"]
