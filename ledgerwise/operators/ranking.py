"""Distributed ranking and exact medians without single-task windows.

``global_position`` numbers the rows of a whole table in a sort order. It
range-partitions by the sort key, sorts each partition, and adds to each row
the number of rows in earlier partitions. The partitioned rows are checkpointed
first, since their sizes and their places must come from the same partitioning.
The only single-task step works on one row per partition.

``exact_group_median`` finds the exact median of each group in a bounded
amount of memory per task: an approximate quantile sketch brackets the median
within a few ranks per ten thousand, and only the values inside that bracket are
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.session import checkpoint_root

_MID = "__mid"
_PID = "__pid"


def global_position(
    df: DataFrame,
    order: list[Column],
    out: str = "position",
    partitions: int | None = None,
    total_out: str | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` over the whole table.

    The order should be total (end it with a unique key) for positions to be
    reproducible. ``total_out``, when given, also adds the table's row count.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_MID, F.monotonically_increasing_id())
        .withColumn(_PID, F.shiftright(F.col(_MID), 33))
        .checkpoint()
    )
    sizes = parted.groupBy(_PID).agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PID,
        F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__offset"),
        F.sum("__size").over(Window.partitionBy()).alias("__total"),
    )
    ranked = parted.join(F.broadcast(offsets), _PID)
    local = F.col(_MID) - F.shiftleft(F.col(_PID), 33)
    ranked = ranked.withColumn(out, (F.col("__offset") + local + 1).cast("long"))
    if total_out:
        ranked = ranked.withColumn(total_out, F.col("__total").cast("long"))
    return ranked.drop(_MID, _PID, "__offset", "__total")


def exact_group_median(
    df: DataFrame,
    group: list[str],
    value: str,
    out: str = "median",
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact median of ``value`` per group; the mean of the two middle values for an even count.

    NULL values are ignored. Returns one row per group with ``out`` and the
    group's value count ``__n``. Memory per group is bounded by the sketch
    size and the values inside the bracket, never by the group's size.
    """
    v = F.col(value)
    data = df.where(v.isNotNull()).select(*group, v.alias("__v"))
    slack = 3.0 / accuracy
    bounds = F.array(F.lit(max(0.0, 0.5 - slack)), F.lit(min(1.0, 0.5 + slack)))
    bracket = data.groupBy(*group).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__v", bounds, accuracy).alias("__b"),
    ).select(*group, "__n", F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"))
    # One grouped count: values inside the bracket keep their own key, values
    # below it share the key NULL, which sorts first, so the running count of
    # a bracket value is its rank in the whole group.
    counted = (
        data.join(bounded_broadcast(bracket, materialize=True), group, "inner")
        .where(F.col("__v") <= F.col("__hi"))
        .groupBy(*group, "__n", F.when(F.col("__v") >= F.col("__lo"), F.col("__v")).alias("__bv"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    running = (
        Window.partitionBy(*group)
        .orderBy(F.col("__bv").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counted = counted.withColumn("__upto", F.sum("__c").over(running))
    # The k-th smallest value overall is the first bracket value whose running count reaches k.
    upto = F.col("__upto")
    lower_rank = F.floor((F.col("__n") + 1) / 2)
    upper_rank = F.floor(F.col("__n") / 2) + 1
    picks = counted.where(F.col("__bv").isNotNull()).groupBy(*group, "__n").agg(
        F.min(F.when(upto >= lower_rank, F.col("__bv"))).alias("__m1"),
        F.min(F.when(upto >= upper_rank, F.col("__bv"))).alias("__m2"),
    )
    return picks.select(*group, "__n", ((F.col("__m1") + F.col("__m2")) / 2).alias(out))
