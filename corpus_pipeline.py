"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept, as a Parquet table,
and returns those that it keeps with their columns as they were; the last one
returns token sequences.  Rows with a null ``doc_id`` can't be named as
duplicates or contaminated and pass those stages.  Rows that repeat a
``doc_id`` are judged alike, and one of those with the same text stays.  An
empty table passes as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import contaminated_passages
from tessera.llm.language import UNDETERMINED, text_language
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality import quality_score
from tessera.llm.queries import GOOD_QUALITY, language_model, quality_model, vocabulary
from tessera.sources.tables import read_table
from tessera.sources.workspace import stored

# A text whose words agree less than this on one language has none.
CLEAR_LANGUAGE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model finds poor."""
    return docs.where(quality_score(spark, quality_model(spark, sf_dir))("text") >= GOOD_QUALITY)


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that are in no language for the most part."""
    found = text_language(spark, language_model(spark, sf_dir))("text")
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= CLEAR_LANGUAGE))


def keep_first_of_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    copies = near_duplicates(docs).where("id <> component_id").select(F.col("id").alias("doc_id"))
    first = docs.join(stored(copies, "dropped_copies"), "doc_id", "left_anti").select(docs.columns)
    loaded_again = stored(first.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated_ids")
    once = first.join(loaded_again, "doc_id", "left_anti")
    return once.union(first.join(loaded_again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = contaminated_passages(docs, read_table(spark, sf_dir, "benchmark")).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(stored(leaks, "dropped_leaks"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and lay it into sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near_duplicates", keep_first_of_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
