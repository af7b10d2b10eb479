"""Learned models: accuracy on held-out rows, odd texts, and recall of the vector search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import language, queries
from tessera.llm.neighbours import exact_products, lists_to_search, nearest_vectors, scan, tail_lengths, train_index
from tessera.llm.words import word_hashes


def test_languages_of_held_out_documents(spark, sf001):
    lang = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf001).join(lang, "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_languages_of_switching_and_odd_texts(spark, sf001):
    from tessera.llm.language import text_language

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    one, two = (docs.where(f"lang = '{x}' and n_chars > 1000").orderBy("doc_id").first().text[:900] for x in ("de", "es"))
    texts = spark.createDataFrame([(0, f"{one} {two}"), (1, None), (2, "12 + 3 !?"), (3, "")], "n int, text string")
    found = text_language(spark, queries.language_model(spark, sf001))
    rows = {r.n: r.found for r in texts.select("n", found("text").alias("found")).collect()}
    longest = sorted(rows[0].spans, key=lambda s: -s.n_words)[:2]
    assert [s.lang for s in sorted(longest, key=lambda s: s.first_word)] == ["de", "es"]
    assert all(rows[n].lang == "und" and rows[n].score == 0 and rows[n].spans == [] for n in (1, 2, 3))


def test_words_beside_a_block_edge_see_both_neighbours():
    lexicon = np.sort(word_hashes([b"aa bb"])[0])
    listed = (lexicon[:, None] == word_hashes([b"aa bb"])[0]).astype(np.float32)
    stay = 2 * np.eye(2, dtype=np.float32)
    model = language.LanguageModel(["a", "b"], np.zeros((language.BUCKETS, 2), np.float32), lexicon, listed, 2 * stay, stay)
    # The word between the languages is in neither lexicon, so only its neighbours speak for it.
    for before in (language.BLOCK_WORDS - 1, language.BLOCK_WORDS):
        found, _ = model.label([b"aa " * before + b"zz" + b" bb" * 70])
        assert abs(found[before] - 0.5).max() < 0.01


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    good, poor = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > p for g in good for p in poor]) > 0.95


def test_neighbours_against_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 48))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 48), (2002, [float("nan")] * 48), (2003, [1.0, None]), (2004, [1.0, 2.0]), (None, [1.0] * 48)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for i in range(0, 1500, 20):
        scores = np.cumsum(vectors * vectors[i], axis=1)[:, -1]
        scores[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:10]) & set(got[i]))
    assert set(got) == set(range(0, 1500, 20)) and hits / (10 * len(got)) >= 0.9
    assert got[100] == list(range(101, 111))
    assert nearest_vectors(table.where("false"), F.lit(True)).count() == 0


def test_a_scan_keeps_the_best_of_long_tied_and_few_vectors():
    rng = np.random.default_rng(5)
    for n, dims, k in ((3000, 256, 10), (500, 64, 20), (40, 7, 39), (5, 64, 20)):
        # Lengths differ a thousandfold, and every fourth vector is one and the same.
        vectors = rng.standard_normal((n, dims)) * 10 ** rng.uniform(-1, 2, (n, 1))
        vectors[::4] = vectors[0]
        queries = np.concatenate((vectors[:3], -vectors[3:5], rng.standard_normal((5, dims))))
        q, v = scan(queries, vectors, tail_lengths(vectors), k)
        found = 0
        for i, query in enumerate(queries):
            scores = exact_products(vectors, query)
            kept = np.sort(scores[v[q == i]])[::-1]
            assert len(kept) >= min(k, n)
            found += np.isclose(kept[:k], np.sort(scores)[::-1][:k]).mean()
        assert found / len(queries) >= 0.95
    # All vectors tied with the best stay, since their ids decide.
    q, v = scan(vectors[:1], np.repeat(vectors[:1], 90, axis=0), tail_lengths(np.repeat(vectors[:1], 90, axis=0)), 20)
    assert len(v) == 90


def test_clustered_vectors_need_few_lists():
    rng = np.random.default_rng(6)
    clustered = rng.standard_normal((32, 24))[rng.integers(0, 32, 4000)] + 0.05 * rng.standard_normal((4000, 24))
    spread = rng.standard_normal((4000, 24))
    few, many = (lists_to_search(train_index(x), x, 20) for x in (clustered, spread))
    assert few <= 4 < 12 < many <= 32
