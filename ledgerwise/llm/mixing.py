"""Mixing document sources to target weights, without sorting the corpus.

Each source gets a budget of words. Every document has a fixed hash, and a source takes
the documents whose hash lies below a threshold. The threshold comes from histograms: word
counts summed by source and hash bucket show in which bucket the running total passes the
budget, and only the documents of that bucket are counted again, in finer buckets, until
a single hash value decides. A larger budget always takes a superset of a smaller one.

A budget above a source's size takes every document once and starts over with the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.session import new_location

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
LEVEL_BITS = 12


@dataclass(frozen=True)
class Mixture:
    """Weights dealt to the sources in the order of their names, over and over.

    ``share`` is the size of the mixture relative to all documents; ``most`` is how often a
    source may be repeated at most. It must be at least ``share``.
    """

    weights: tuple[int, ...] = (5, 2, 1)
    share: float = 1.5
    most: int = 2


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def place(doc_id: str = "doc_id") -> Column:
    """The fixed hash of a document, from 0 to 2**60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit("mix")), 64 - HASH_BITS)


def source_targets(totals: DataFrame, mixture: Mixture) -> DataFrame:
    """``totals`` (source, source_size) with ``target``, in words.

    The shared level is the largest one that a group of sources can reach once all
    sources that fill up earlier have stopped at their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    dealt = F.element_at(
        F.array(*[F.lit(float(w)) for w in mixture.weights]),
        (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(mixture.weights))) + 1).cast("int"),
    )
    weighed = totals.withColumn("weight", dealt).withColumn("limit", F.col("source_size") * float(mixture.most))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * mixture.share
    return (
        weighed.withColumn("level", (wanted - full) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source`` and ``below``: documents with a smaller hash come closest to the budget.

    ``sizes`` has source, size and place; ``budgets`` has source and budget. Documents that
    share a hash value are taken or left together.
    """
    spark = sizes.sparkSession
    folder = new_location(spark, "mixing-thresholds")
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    state = budgets.select("source", F.col("budget").alias("rest"), F.lit(0).cast("long").alias("start"))
    decided = None
    for level in range(1, HASH_BITS // LEVEL_BITS + 1):
        width = HASH_BITS - LEVEL_BITS * level
        state = bounded_broadcast(state)
        inside = sizes.alias("s").join(
            state.alias("t"),
            F.col("s.source").eqNullSafe(F.col("t.source"))
            & (F.col("s.place") >= F.col("t.start"))
            & (F.col("s.place") < F.col("t.start") + F.lit(1 << (width + LEVEL_BITS))),
        )
        histogram = (
            inside.where("s.size > 0")
            .groupBy("s.source", "t.rest", F.shiftright("s.place", width).alias("bucket"))
            .agg(F.sum("s.size").alias("words"), F.min("s.place").alias("low"), F.max("s.place").alias("high"))
            .withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        )
        boundary = histogram.where("before <= rest and rest < before + words").select(
            "source",
            (F.col("rest") - F.col("before")).alias("rest"),
            F.shiftleft("bucket", width).alias("start"),
            "words",
            "low",
            "high",
        )
        boundary.write.parquet(f"{folder}/{level}")
        boundary = spark.read.parquet(f"{folder}/{level}")
        single = boundary.where("low = high").select(
            "source", F.when(F.col("rest") * 2 > F.col("words"), F.col("high") + 1).otherwise(F.col("low")).alias("below")
        )
        decided = single if decided is None else decided.unionByName(single)
        state = boundary.where("low < high").select("source", "rest", "start")
        if state.isEmpty():
            break
    return decided


def plan_mixture(docs: DataFrame, mixture: Mixture | None = None) -> tuple[DataFrame, DataFrame]:
    """Sizes per document, and per source how to draw from it.

    The first table has doc_id, source, size and place. The second has source, source_size, target,
    ``rounds`` (how often every document is taken) and ``below`` (documents with a smaller hash
    are taken once more).
    """
    mixture = mixture or Mixture()
    spark = docs.sparkSession
    folder = new_location(spark, "mixing")
    docs.select("doc_id", "source", word_count().alias("size"), place().alias("place")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), mixture)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets.withColumn("rounds", rounds).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    budgets = targets.select("source", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget"))
    thresholds = hash_thresholds(sizes, budgets.where("budget > 0"))
    draws = targets.alias("t").join(
        thresholds.alias("h"), F.col("t.source").eqNullSafe(F.col("h.source")), "left"
    ).select("t.*", F.coalesce("h.below", F.lit(0)).alias("below"))
    draws.write.parquet(f"{folder}/draws")
    return sizes, spark.read.parquet(f"{folder}/draws")


def _draw(rows: DataFrame, draws: DataFrame) -> DataFrame:
    """``rows`` (with source and place) joined to their source's draw, and ``copies``."""
    joined = rows.alias("s").join(
        bounded_broadcast(draws).alias("d"), F.col("s.source").eqNullSafe(F.col("d.source"))
    )
    copies = F.col("d.rounds") + F.when(F.col("s.place") < F.col("d.below"), 1).otherwise(0)
    return joined.withColumn("copies", copies.cast("int"))


def mixture_report(docs: DataFrame, mixture: Mixture | None = None) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words taken from it.

    Documents without text have size 0. Documents without a source form one source, last in
    order. Rows that repeat an id are taken or left together. An empty table gives no rows.
    """
    sizes, draws = plan_mixture(docs, mixture)
    return _draw(sizes, draws).select(
        "s.doc_id", "s.size", "d.source_size", "d.target", (F.col("s.size") * F.col("copies")).alias("taken")
    )


def mix_documents(docs: DataFrame, mixture: Mixture | None = None) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as it is taken."""
    _, draws = plan_mixture(docs, mixture)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", place().alias("place"))
    return _draw(rows, draws).where("copies > 0").select(
        "s.row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    ).select("row.*")
