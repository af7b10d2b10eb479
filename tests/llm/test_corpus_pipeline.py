"""The chain from documents to sequences: every stage alone, and odd tables through all of them."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import queries


@pytest.fixture(scope="module")
def small(spark, sf001, tmp_path_factory):
    """Real documents with some rows loaded twice, an empty and a null text, and columns whose names are used inside."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("*", "1 as _found", "source as id", "lang as label")
    odd = docs.limit(2).selectExpr("-doc_id - 1 as doc_id", "if(doc_id % 2 = 0, null, '') as text", *docs.columns[2:])
    twice = docs.where("doc_id % 50 = 0")
    docs.union(odd).union(twice).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_stage_keeps_whole_rows_and_drops_what_it_should(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    all_rows = {(r.doc_id, r.text) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        rows = [(r.doc_id, r.text) for r in kept.collect()]
        assert set(rows) <= all_rows
        assert len(rows) > 0.6 * len(all_rows), name
        ids = {i for i, _ in rows}
        if name == "quality":
            assert np.mean([(i in ids) == (q == 1) for i, q in labels.items()]) > 0.95
        if name == "language":
            assert not any(text is None or text == "" for _, text in rows)
        if name == "near_duplicates":
            assert len(rows) == len(ids)
        if name == "benchmark_leaks":
            leaks = {r.doc_id for r in queries.benchmark_leaks(spark, small).collect()}
            assert leaks and not leaks & ids and len(ids) == len({i for i, _ in all_rows}) - len(leaks)


def test_all_stages_in_a_row(spark, small):
    pieces = corpus_pipeline.run(spark, small)
    assert pieces.where("length < 1 or offset + length > 2048").count() == 0
    assert pieces.select("doc_id", "piece").distinct().count() == pieces.count() > 50


def test_an_empty_table_gives_no_rows(spark, small, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    for job in (
        queries.document_languages, queries.document_quality, queries.document_sequences, queries.benchmark_leaks, queries.document_token_counts,
        queries.duplicate_groups, queries.document_shards, queries.document_model_scores, queries.filter_order_audit, queries.repeated_passages,
    ):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
