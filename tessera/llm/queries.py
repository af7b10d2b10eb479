"""Jobs over the tables of a data folder, each a thin call of one operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.backoff import backoff_scores
from tessera.llm.contamination import contaminated_passages
from tessera.llm.filter_audit import audit_filters, document_failures
from tessera.llm.language import LanguageModel, fit_language_model, text_language
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.neighbours import nearest_vectors
from tessera.llm.packing import pack_documents
from tessera.llm.phrases import collocations
from tessera.llm.quality import QualityModel, fit_quality_model, quality_score
from tessera.llm.repeats import remove_repeats
from tessera.llm.sharding import assign_shards
from tessera.llm.token_counts import count_tokens
from tessera.sources.tables import read_table


# Texts from this probability on count as good.
GOOD_QUALITY = 0.3


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    return pieces.select(
        F.col("id").alias("doc_id"),
        "piece",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with its place and similarity."""
    found = contaminated_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; the first of each is kept."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.col("n_shingles").cast("long").alias("n_shingles"),
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards by document id, with the shard each document would have among nine."""
    rows = assign_shards(read_table(spark, data_dir, "documents"))
    return rows.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def _fold(id_col: str, folds: int) -> Column:
    """The part of the rows that a document belongs to, for holding some out of learning."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Learn languages from three quarters of the documents; fold 2 of 4 is held out."""
    return fit_language_model(read_table(spark, data_dir, "documents").where(_fold("doc_id", 4) != 2))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Learn quality from four fifths of the labelled documents; fold 0 of 5 is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_fold("doc_id", 5) != 0).select("doc_id", "quality")
    return fit_quality_model(docs.join(labels, "doc_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, and whether it was held out of learning."""
    found = text_language(spark, language_model(spark, data_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", found("text").alias("found"))
    return docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, and whether it was held out of learning."""
    score = quality_score(spark, quality_model(spark, data_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", score("text").alias("score"))
    return docs.select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return counts.withColumnRenamed("id", "doc_id")


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of the corpus foretells each document, in total and per word."""
    scores = backoff_scores(read_table(spark, data_dir, "documents"), order=3)
    return scores.select(
        F.col("id").alias("doc_id"), "n_words", "log_score", (F.col("log_score") / F.col("n_words")).alias("mean_log_score")
    )


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source, at every step of every order."""
    failures = document_failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return audit_filters(failures, "ABCDE")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur more than once."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
