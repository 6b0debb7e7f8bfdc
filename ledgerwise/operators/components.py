"""Connected components of a graph given as an edge list, in few rounds and bounded memory.

Each round applies two star operations to the edge list. The large star hangs
every neighbour that is greater than a node on the smallest node around it;
the small star does the same for the smaller neighbours. Chains shorten to a
fraction of their length each time, so the number of rounds grows with the
logarithm of the longest chain and the loop ends only when nothing changes.

A round is grouped minimums and equi-joins. A node with many neighbours costs
one row per neighbour, and adaptive execution splits its side of the join. The
edge list is checkpointed to the shared folder after each round, so a lost
executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import checkpoint_root


def _hang(pairs: DataFrame, keep_greater: bool) -> DataFrame:
    """For pairs (a, b): link each kept b, and a itself, to the smallest node around a."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m"))
    if keep_greater:
        hung = pairs.where("b > a").join(smallest, "a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")
        )
    else:
        hung = pairs.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = hung.unionByName(smallest.select("a", F.col("m").alias("b")))
    return hung.where("a <> b").distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    ).first()
    return row[0], row[1]


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node on an edge.

    Edges may repeat, point either way or join a node to itself. Edges with a
    NULL end are ignored. A node that only has an edge to itself forms its own
    component.
    """
    checkpoint_root(edges.sparkSession)
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    alone = given.where("a = b").select(F.col("a").alias("node"))
    current = (
        given.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = _state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _hang(both, keep_greater=True)
        current = _hang(stars, keep_greater=False).checkpoint()
        after = _state(current)
        if after == before:
            break
        before = after
    hung = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node")).unionByName(alone).distinct()
    roots = roots.join(hung, "node", "left_anti").select("node", F.col("node").alias("component"))
    return hung.unionByName(roots)
