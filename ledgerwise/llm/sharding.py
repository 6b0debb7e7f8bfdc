"""Cutting a corpus into shards that all have the same mixture of sources.

The documents of each source are shuffled by a seeded hash and ranked. Dividing the rank by
the size of the source gives each document a fraction between 0 and 1, and sorting by that
fraction spreads every source evenly over the whole order. Equal cuts of the order then hold
each source in proportion, and their row counts differ by one at most.

No rank needs a whole source, or the whole corpus, in one task: rows are counted by
bucket of their sort key, and a row's rank is its place in the bucket plus the rows of all
earlier buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.session import new_location

ROWS_PER_BUCKET = 4096


def _ranked(rows: DataFrame, group: list[str], bucket: Column, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: the 0-based rank of each row within ``group``; ``bucket`` must ascend with ``order``."""
    keys = [F.col(g) for g in group]
    rows = rows.withColumn("__bucket", bucket)
    counts = rows.groupBy(*group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(g).alias(f"__{g}") for g in group],
        F.col("__bucket").alias("__at"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
    )
    within = Window.partitionBy(*keys, "__bucket").orderBy(*order)
    numbered = rows.withColumn("__place", F.row_number().over(within) - 1)
    same = F.col("__bucket") == F.col("__at")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"__{g}"))
    joined = numbered.join(bounded_broadcast(offsets), same)
    return joined.withColumn(out, F.col("__place") + F.col("__before")).drop(
        "__bucket", "__place", "__before", "__at", *[f"__{g}" for g in group]
    )


def assign_shards(docs: DataFrame, shards: int = 24, seed: int = 7) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8 for its end mark; a missing text has none. ``slot``
    numbers the rows of a shard from 0 without gaps. Documents without a source form a source of
    their own. Rows that are equal in every column are placed like different ones. An empty table
    gives an empty result. The same input, seed and shard count give the same shards.
    """
    spark = docs.sparkSession
    folder = new_location(spark, "sharding")
    docs.select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1).alias("shuffled"),
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    total = rows.count()
    buckets = 1 << max(0, math.ceil(math.log2(max(1, total / ROWS_PER_BUCKET))))
    sources = rows.groupBy("source").agg(F.count(F.lit(1)).alias("source_rows"))

    tie = [F.col("shuffled"), F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    top_bits = F.shiftright("shuffled", 63 - int(math.log2(buckets)))
    ranked = _ranked(rows, ["source"], top_bits, tie, "rank")
    spread = (
        ranked.alias("r")
        .join(bounded_broadcast(sources).alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        .select("r.*", ((F.col("r.rank") + 0.5) / F.col("s.source_rows")).alias("fraction"))
    )
    stretch = F.floor(F.col("fraction") * buckets)
    ordered = _ranked(spread, [], stretch, [F.col("fraction"), F.xxhash64("source"), F.col("source"), *tie], "position")
    exact = F.expr(f"position * {shards} div {max(1, total)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        ordered.withColumn("shard", exact)
        .withColumn("slot", F.col("position") - first)
        .select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")
    )


def shard_report(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and slot of each document; ``law`` names what the shards keep level: their row counts."""
    return assign_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
