"""Monthly demand per product, and its forecast for the coming year.

Most products sell a few pieces a month, so their own history says little about single months. The
forecast takes the level from the product's latest two years, and what all products share from all of
them: the shape of the year, and how fast sales grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions import order_day
from ledgerwise.session import checkpoint_root


def monthly_demand(lines: DataFrame) -> DataFrame:
    """Pieces sold per product_id and month (counted from year 0), from the output of ``order_line_revenue``."""
    day = order_day("order_date")
    sold = lines.where(F.col("product_id").isNotNull() & day.isNotNull())
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    return sold.groupBy("product_id", month).agg(F.sum("quantity").alias("quantity"))


def product_demand_forecast(lines: DataFrame, first_month: str = "2024-01", months: int = 12) -> DataFrame:
    """Pieces per product for each of ``months`` from ``first_month`` on, learned from earlier months only.

    A product's level is its mean monthly demand over the latest two years, or since its first sale, the
    later year counting double. Every product with earlier demand gets all months.
    """
    checkpoint_root(lines.sparkSession)
    year, month = map(int, first_month.split("-"))
    first = year * 12 + month - 1
    past = monthly_demand(lines).where(F.col("month") < first).checkpoint()
    ago = F.lit(first) - F.col("month")  # 1 is the latest month
    years = F.ceil(ago / 12)

    # At most one row per month of the calendar: what all products sold.
    sums = past.groupBy("month").agg(F.sum("quantity").alias("quantity")).collect()
    totals = {first - r["month"]: float(r["quantity"] or 0) for r in sums}
    latest, before = (sum(totals.get(k, 0.0) for k in range(a, a + 12)) for a in (1, 13))
    growth = min(max(latest / before, 0.5), 2.0) if latest and before else 1.0
    shape = []
    for k in range(months):  # the same month in up to three earlier years, each against its own year
        shares = []
        for back in range(3):
            whole = sum(totals.get(a, 0.0) for a in range(12 * back + 1, 12 * back + 13))
            if whole and max(totals) >= 12 * (back + 1):
                shares.append(12 * totals.get(12 * (back + 1) - k % 12, 0.0) / whole)
        shape.append(sum(shares) / len(shares) if shares else 1.0)

    weight = F.when(years == 1, 2.0).when(years == 2, growth).otherwise(0.0)
    since = F.max(ago)
    covered = 2.0 * F.least(since, F.lit(12)) + F.least(F.greatest(since - 12, F.lit(0)), F.lit(12))
    level = past.groupBy("product_id").agg((F.sum(F.col("quantity") * weight) / covered).alias("level"))
    ahead = F.posexplode(F.array(*[F.lit(s * growth) for s in shape])).alias("k", "factor")
    number = F.lit(first) + F.col("k")
    return level.select("product_id", "level", ahead).select(
        "product_id",
        F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1).alias("month"),
        F.greatest(F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)), F.lit(0.0)).alias("predicted_quantity"),
    )
