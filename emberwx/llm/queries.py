"""Corpus queries over a folder of tables: documents, labels and benchmark.

Each function takes (spark, tables_folder) and runs its operator over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from emberwx.llm import decontamination, language_model, license_scan, merge_pieces, quality_rules, repeated_passages, secret_scan, sequence_packing, similar_documents, token_counts, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names or quotes, and where."""
    return license_scan.license_summary(_table(spark, folder, "documents"))


def secret_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    return secret_scan.secret_summary(_table(spark, folder, "documents"))


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it is kept."""
    return quality_rules.quality_summary(_table(spark, folder, "documents"))


def token_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether they exceed a model's context."""
    return token_counts.token_summary(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def decontamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, by four-word shingles and a similarity of 0.85."""
    return similar_documents.group_similar(_table(spark, folder, "documents"), n=4, threshold=0.85)


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur more than once."""
    return repeated_passages.repetition_summary(_table(spark, folder, "documents"))


def merge_pieces_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as the pieces of a merge vocabulary, with a tenth of the merges skipped."""
    return merge_pieces.encode_pieces(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def language_model_query(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is by a piece model and a word model of the training documents."""
    return language_model.score_texts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces lie in training sequences of 2,048 tokens."""
    return sequence_packing.packing_summary(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
