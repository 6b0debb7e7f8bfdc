"""From raw documents to packed token ids: filter, deduplicate, decontaminate, mix, tokenise.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the input tables. Its result is written as Parquet and read again for the next one, so a lost
executor never repeats an earlier stage. Texts are used whole, however long, and an empty table
gives an empty result. Further columns are kept up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.llm.decontamination import drop_leaking_documents
from ledgerwise.llm.jaccard_join import keep_one_per_group
from ledgerwise.llm.mixing import mix_documents
from ledgerwise.llm.quality_rules import keep_good_documents
from ledgerwise.llm.token_output import token_report
from ledgerwise.session import new_location


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Missing and empty texts have under 20 words, so they go. Repeated rows are judged alike.
    """
    return keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows that repeat an id stay or go together. Rows without an id or without words stay.
    """
    return keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item.

    Rows that repeat an id go together when one of them contains an item. Rows without an id stay.
    """
    return drop_leaking_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the target weight of their source; some occur twice.

    Documents without a source form a source of their own. Rows that repeat an id are drawn together.
    """
    return mix_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Index of the token ids written for the mixture: one row for each row of ``docs``.

    A missing or empty text is written as the end mark alone.
    """
    return token_report(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", decontaminate),
    ("source mixture", mix),
    ("token ids", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; intermediate tables go to a new shared folder."""
    folder = new_location(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
