"""Packing of many small partitions, and strings that are one token."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import queries
from tessera.llm.packing import OpenSequences, pack_documents


def test_small_partitions_are_packed_together(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").repartition(211)
    pieces = pack_documents(docs, queries.vocabulary("byte_bpe_50k.tiktoken"))
    used = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.sum("n"), F.count("*"), F.max("n")).first()
    assert used[2] <= 2048
    assert used[1] <= 1.02 * -(-used[0] // 2048)


def test_end_of_text_is_one_token_as_in_tokenizers(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["<|endoftext|>", "one <|endoftext|> two", "a<|endoftext|>b <|endoftext|>", "  <|endoftext|>\n<|endof text|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pack_documents(docs, queries.vocabulary("byte_bpe_50k.tiktoken")).collect():
        ids = plain.encode(texts[row.id], add_special_tokens=False).ids
        assert list(np.frombuffer(row.token_ids, dtype="<u4")) == [*ids, 0]


def test_a_full_piece_closes_no_open_sequence():
    opened = OpenSequences(10, 2)
    assert [opened.place(n) for n in (6, 7, 10, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (1, 7)]
