"""Corpus jobs as functions of a session and the folder that holds the tables.

Each reads whole Parquet tables (``documents``, and ``labels`` or ``benchmark`` where needed) and
returns a DataFrame with one row per document or per finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.llm import (
    dataset_manifest,
    decontamination,
    jaccard_join,
    language_id,
    mixing,
    personal_data,
    quality_model,
    quality_rules,
    repeated_text,
    sharding,
    token_alignment,
    token_output,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def find_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when text repeated from earlier on is removed."""
    return repeated_text.repeated_text_report(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from the labelled ones."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Most likely language of each document."""
    return language_id.language_report(_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mixture of the sources takes from each document."""
    return mixing.mixture_report(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in each document."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group and number of near copies of each document."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Index of the packed token ids written for all documents."""
    return token_output.token_report(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document, and whether it is kept."""
    return quality_rules.quality_report(_table(spark, folder, "documents"))


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it for each document."""
    return sharding.shard_report(_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones."""
    return quality_model.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of each document against one root hash for all, with some documents tampered with."""
    return dataset_manifest.manifest_report(_table(spark, folder, "documents"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document."""
    return token_alignment.alignment_report(_table(spark, folder, "documents"))
