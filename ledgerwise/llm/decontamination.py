"""Finding benchmark items inside training documents.

An item leaks when a document contains at least a given share of its five-word shingles.
Documents are far longer than items, so comparing whole-document signatures says little;
the search sketches the short side instead. Each item keeps its smallest MinHash values, more
of them the larger the size class of the item, and every shingle of every document is
looked up among them. The share of values found estimates the containment. Items whose
count is too low for the threshold, except with probability one in a million, are dropped,
and the remaining pairs are verified on full shingle sets.

Everything is built from DataFrame functions. The benchmark side is broadcast only after
a check of its row count; a larger one is joined by shuffle.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.session import new_location

SHINGLE_WORDS = 5
BLANKS = " \t\n\v\f\r"
# Values kept per item: a base, and more for each doubling of the item's size.
SKETCH_BASE, SKETCH_STEP = 8, 4
MAX_CLASS = 40


@functools.cache
def _least_hits(sketch: int, threshold: float, risk: float = 1e-6) -> int:
    """Fewest sketch values found in a document that holds ``threshold`` of the item."""
    chance = 0.0
    for hits in range(sketch + 1):
        chance += math.comb(sketch, hits) * threshold**hits * (1 - threshold) ** (sketch - hits)
        if chance > risk:
            return max(1, hits)
    return sketch


def _shingles(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and ``shingle``: the hash of every run of five words in each text, ignoring case.

    A text of one to four words has a single shingle of all its words. The starts are exploded, not
    the shingles, so that hashing stays in generated code.
    """
    trimmed = F.trim(F.lower("text"), F.lit(BLANKS))
    words = F.when(trimmed != "", F.split(trimmed, f"[{BLANKS}]+")).alias("words")
    # Words past the end are null, which the hash leaves out.
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    starts = F.when(F.col("words").isNotNull(), F.sequence(F.lit(0), last))
    return (
        rows.select(key, words)
        .select(key, "words", F.explode(starts).alias("at"))
        .select(key, F.xxhash64(*[F.get("words", F.col("at") + k) for k in range(SHINGLE_WORDS)]).alias("shingle"))
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", item_id: str = "item_id"
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for each benchmark item found in a document.

    Both tables have a ``text`` column. Texts without words match nothing. An item of one to four words
    is compared as a whole: it is found in documents of just these words, since nearly every longer text
    holds some phrase that short. Rows that repeat a document id count as one document made
    of all their texts, and likewise for items. Rows without an id are ignored, as are further
    columns. No leak, or an empty table, gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), "text").where("doc_id is not null")
    items = benchmark.select(F.col(item_id).alias("item_id"), "text").where("item_id is not null")
    folder = new_location(spark, "decontamination")

    by_value = Window.partitionBy("item_id").orderBy(F.xxhash64("shingle"), "shingle")
    whole = Window.partitionBy("item_id")
    size_class = F.ceil(F.log2(F.col("item_size").cast("double"))).cast("int")
    _shingles(items, "item_id").distinct().select(
        "item_id",
        "shingle",
        F.row_number().over(by_value).alias("place"),
        F.count(F.lit(1)).over(whole).alias("item_size"),
    ).withColumn("sketch", F.least(F.col("item_size"), SKETCH_BASE + SKETCH_STEP * size_class)).write.parquet(
        f"{folder}/items"
    )
    item_shingles = spark.read.parquet(f"{folder}/items")

    floors = F.array(*[F.lit(_least_hits(k, threshold)) for k in range(1, SKETCH_BASE + SKETCH_STEP * MAX_CLASS + 1)])
    sketches = item_shingles.where("place <= sketch").select("item_id", "shingle", "sketch")
    _shingles(rows, "doc_id").join(bounded_broadcast(sketches), "shingle").groupBy("doc_id", "item_id", "sketch").agg(
        F.countDistinct("shingle").alias("hits")
    ).where(F.col("hits") >= F.element_at(floors, F.col("sketch").cast("int"))).select(
        "doc_id", "item_id"
    ).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    suspects = rows.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    full = bounded_broadcast(item_shingles.select("item_id", "shingle", "item_size"))
    return (
        _shingles(suspects, "doc_id")
        .join(full, "shingle")
        .groupBy("doc_id", "item_id", "item_size")
        .agg(F.countDistinct("shingle").alias("common"))
        .where(F.col("common") >= threshold * F.col("item_size"))
        .join(candidates, ["doc_id", "item_id"], "left_semi")
        .select("doc_id", "item_id", (F.col("common") / F.col("item_size")).alias("containment"))
    )


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without an id stay."""
    leaking = find_leaks(docs, benchmark).select(F.col("doc_id").alias("__leaking")).distinct()
    return docs.join(leaking, docs["doc_id"] == leaking["__leaking"], "left_anti")
