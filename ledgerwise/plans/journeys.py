"""What customers do over time: records on file at each order, waits for a second order, product sequences, visits.

A single account may hold a large part of all rows. Nothing here sorts all rows of one customer in
one task: rows are first reduced to at most one per day, or cut by day, and what is left per customer
is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions import cohort_of, order_day
from ledgerwise.functions.cleaning import order_day_sql
from ledgerwise.operators.customers import CLEAN_CUSTOMERS_SQL
from ledgerwise.operators.joins import bounded_broadcast, skew_safe_join
from ledgerwise.operators.orders import CLEAN_ORDERS_SQL
from ledgerwise.plans.incremental import CUSTOMER_SCD2_HISTORY_SQL
from ledgerwise.session import checkpoint_root

_MICROS_PER_DAY = 86_400_000_000


# --- Customer details at the time of the order ------------------------------------------------


def orders_with_customer_at_purchase(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Every fact row with the name, email and phone that were on file at the end of its order day.

    ``history`` has one row per customer and ``valid_from``. The few records of a customer travel as
    one list, so each order meets its customer once, however many versions there are.
    """
    details = ["valid_from", "full_name", "email", "phone"]
    records = history.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct(*details))).alias("records"))
    orders = facts.select("order_id", "customer_id", "order_date", "ingested_at", "usd_amount")
    joined = skew_safe_join(orders, records, "customer_id", "left")
    day_end = (F.unix_date(order_day("order_date")).cast("long") + 1) * F.lit(_MICROS_PER_DAY)
    known = F.filter("records", lambda r: F.unix_micros(r["valid_from"]) < F.col("day_end"))
    latest = joined.withColumn("day_end", day_end).withColumn("latest", F.try_element_at(known, F.lit(-1)))
    return latest.select(*orders.columns, *[F.col(f"latest.{d}").alias(d) for d in details])


# --- Waiting time until the second order -------------------------------------------------------


def time_to_second_order(dim: DataFrame, facts: DataFrame, last_day: str = "2024-12-31") -> DataFrame:
    """Kaplan-Meier estimate, per signup cohort, of the share still without a second order day.

    A wait begins on a customer's first order day and ends on the next different one. Customers without
    one by ``last_day`` are still waiting then: they count as at risk up to that length and never as a
    second order. One row per cohort and length on which a wait ended.
    """
    end = F.to_date(F.lit(last_day))
    days = facts.select("customer_id", order_day("order_date").alias("day")).where(F.col("day") <= end).distinct()
    firsts = days.groupBy("customer_id").agg(F.slice(F.array_sort(F.collect_list("day")), 1, 2).alias("first"))
    second = F.try_element_at("first", F.lit(2))
    waits = firsts.join(dim.select("customer_id", cohort_of("signup_date").alias("customer_cohort")), "customer_id").select(
        "customer_cohort",
        F.datediff(F.coalesce(second, end), F.try_element_at("first", F.lit(1))).alias("days"),
        second.isNotNull().cast("long").alias("finished"),
    )
    lengths = waits.groupBy("customer_cohort", "days").agg(
        F.count(F.lit(1)).alias("waits"), F.sum("finished").alias("second_orders")
    )
    by_cohort = Window.partitionBy("customer_cohort")  # at most one row per day of the calendar
    at_risk = F.sum("waits").over(by_cohort.orderBy(F.col("days").desc())).alias("at_risk")
    ended = lengths.select("customer_cohort", "days", at_risk, "second_orders").where("second_orders > 0")
    still = F.product(1 - F.col("second_orders") / F.col("at_risk")).over(by_cohort.orderBy("days"))
    return ended.select("customer_cohort", "days", "at_risk", "second_orders", still.alias("waiting_share"))


# --- Products bought one after another ---------------------------------------------------------


def purchase_sequences(purchases: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Product sequences that at least ``min_share`` of all buyers follow, each product on a later day.

    ``purchases`` has customer_id, product_id and day. A sequence can only hold products that as many
    buyers bought, of which there are few; the others are left out first, so that the history of an
    account that buys everything stays short. Frequent sequences are then grown by prefix projection.
    """
    spark = purchases.sparkSession
    checkpoint_root(spark)
    bought = purchases.select("customer_id", "product_id", "day").distinct().checkpoint()
    buyers = bought.select("customer_id").distinct().count()
    least = next((n for n in range(max(1, int(min_share * buyers) - 1), buyers + 1) if n / buyers >= min_share), 1)
    frequent = (
        bought.groupBy("product_id").agg(F.countDistinct("customer_id").alias("n")).where(F.col("n") >= least).select("product_id")
    )
    baskets = (
        bought.join(bounded_broadcast(frequent, materialize=True), "product_id", "left_semi")
        .groupBy("customer_id", "day")
        .agg(F.collect_list("product_id").alias("items"))
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("day", "items"))).alias("days"))
        .select(F.col("days.items").alias("sequence"))
        .checkpoint()
    )
    histories = baskets.count()
    if not histories:
        return spark.createDataFrame([], "products array<long>, customers long, share double")
    # Half a customer below the limit, so that rounding can't move it.
    miner = PrefixSpan(minSupport=(least - 0.5) / histories, maxPatternLength=1_000_000)
    found = miner.findFrequentSequentialPatterns(baskets).where(F.forall("sequence", lambda items: F.size(items) == 1))
    return found.select(
        F.flatten("sequence").alias("products"), F.col("freq").alias("customers"), (F.col("freq") / F.lit(buyers)).alias("share")
    )


# --- Visits ------------------------------------------------------------------------------------


def visit_conversion(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per user: events that follow each other within ``gap_minutes``, and the purchases among them.

    Events without a user or time are left out, and copies of a row count once. Each user's events are
    first joined into visits day by day; pieces of a visit that runs past midnight are joined after that.
    """
    used = events.where("user_id is not null and ts is not null").distinct()
    pieces = used.select(
        "user_id",
        F.to_date("ts").alias("day"),
        F.col("ts").alias("visit_start"),
        F.col("ts").alias("visit_end"),
        F.lit(1).cast("long").alias("events"),
        F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("long").alias("purchases"),
    )
    return _join_pieces(_join_pieces(pieces, ["user_id", "day"], gap_minutes), ["user_id"], gap_minutes)


def _join_pieces(pieces: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Join neighbouring pieces of visits that lie at most the gap apart. Pieces must not overlap."""
    order = Window.partitionBy(*keys).orderBy("visit_start", "visit_end")
    gap = F.expr(f"make_dt_interval(0, 0, {gap_minutes})")
    apart = F.col("visit_start") - F.lag("visit_end").over(order) > gap
    numbered = pieces.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("visit", F.sum("starts").over(order))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    ).drop("visit")


# --- Reference SQL (DuckDB) ---------------------------------------------------------

ORDERS_WITH_CUSTOMER_AT_PURCHASE_SQL = f"""
WITH o AS (SELECT *, CAST({order_day_sql("order_date")} + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS day_end FROM ({CLEAN_ORDERS_SQL})),
h AS ({CUSTOMER_SCD2_HISTORY_SQL})
SELECT o.order_id, o.customer_id, o.order_date, o.ingested_at, o.usd_amount, h.valid_from, h.full_name, h.email, h.phone
FROM o ASOF LEFT JOIN h ON o.customer_id = h.customer_id AND o.day_end > h.valid_from
"""

TIME_TO_SECOND_ORDER_SQL = f"""
WITH d AS (
  SELECT DISTINCT customer_id, {order_day_sql("order_date")} AS day FROM ({CLEAN_ORDERS_SQL})
  WHERE {order_day_sql("order_date")} <= DATE '2024-12-31'),
placed AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day) AS n FROM d),
waits AS (
  SELECT customer_id, min(day) AS begun, max(day) FILTER (WHERE n = 2) AS ended FROM placed WHERE n <= 2 GROUP BY customer_id),
w AS (
  SELECT substring(c.signup_date, 1, 7) AS cohort, ended, coalesce(ended, DATE '2024-12-31') - begun AS days
  FROM waits JOIN ({CLEAN_CUSTOMERS_SQL}) c USING (customer_id)),
lengths AS (SELECT DISTINCT cohort, days FROM w WHERE ended IS NOT NULL),
risk AS (
  SELECT l.cohort, l.days, count(*) AS at_risk, count(*) FILTER (WHERE w.ended IS NOT NULL AND w.days = l.days) AS second_orders
  FROM lengths l JOIN w ON w.cohort IS NOT DISTINCT FROM l.cohort AND w.days >= l.days GROUP BY ALL)
SELECT cohort AS customer_cohort, days, at_risk, second_orders,
       product(1 - second_orders / at_risk) OVER (PARTITION BY cohort ORDER BY days) AS waiting_share
FROM risk
"""

VISIT_CONVERSION_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, TRUE) AS starts FROM e),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""
