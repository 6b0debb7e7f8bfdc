"""Order cleaning: amount filter, exchange-rate match, US-dollar valuation.

``clean_orders`` builds the order fact table: orders with a present, positive
amount, each valued in US dollars at the exact-day rate of its currency. The
rate table is small and fixed in size (currencies times days), so it is
broadcast after a size check and the order side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions import (
    FALLBACK_RATE,
    is_missing_amount,
    is_valid_amount,
    order_day,
    round_cents,
    usable_rate,
)
from ledgerwise.functions.cleaning import round_cents_sql, usable_rate_sql, valid_amount_sql
from ledgerwise.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "currency",
    "status",
    "ingested_at",
]

_RATE_CURRENCY = "__rate_currency"
_RATE_DATE = "__rate_date"
_RATE = "__rate"


def filter_invalid_orders(orders: DataFrame, amount: str = "total_amount") -> DataFrame:
    """Keep orders whose amount is present, not NaN and above zero; status is not consulted."""
    return orders.where(is_valid_amount(amount))


def rate_lookup(rates: DataFrame) -> DataFrame:
    """The three rate columns the order join needs, renamed so they cannot clash with order columns."""
    return rates.select(
        F.col("currency").alias(_RATE_CURRENCY),
        F.col("date").alias(_RATE_DATE),
        F.col("rate_to_usd").alias(_RATE),
    )


def attach_exchange_rate(
    orders: DataFrame,
    rates: DataFrame,
    out: str = "rate_to_usd",
    fallback: float = FALLBACK_RATE,
    fallback_flag: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Attach the exact-day rate of each order's currency, never dropping an order.

    Currency and order_date must equal the rate's currency and date as exact
    text; NULL matches NULL in each key. An order matching k rate rows appears
    k times. No match, and a matched NULL or NaN rate, give ``fallback``.
    ``fallback_flag``, when given, names a boolean column telling which rows
    fell back.
    """
    lookup = bounded_broadcast(rate_lookup(rates), max_broadcast_rows)
    cond = F.col("currency").eqNullSafe(F.col(_RATE_CURRENCY)) & F.col("order_date").eqNullSafe(
        F.col(_RATE_DATE)
    )
    joined = orders.join(lookup, cond, "left")
    if fallback_flag:
        raw = F.col(_RATE)
        joined = joined.withColumn(fallback_flag, raw.isNull() | F.isnan(raw))
    return joined.withColumn(out, usable_rate(_RATE, fallback)).drop(_RATE_CURRENCY, _RATE_DATE, _RATE)


def convert_to_usd(
    orders: DataFrame,
    rates: DataFrame,
    amount: str = "total_amount",
    out: str = "usd_amount",
    fallback: float = FALLBACK_RATE,
    keep_rate: bool = False,
    fallback_flag: str | None = None,
) -> DataFrame:
    """Value every order in US dollars, rounded to cents half to even.

    ``usd_amount = rint(total_amount * rate * 100) / 100`` in double precision,
    with the rate and row multiplicity of ``attach_exchange_rate``. The rate
    column is dropped unless ``keep_rate``.
    """
    rated = attach_exchange_rate(orders, rates, "__usd_rate", fallback, fallback_flag)
    valued = rated.withColumn(out, round_cents(F.col(amount) * F.col("__usd_rate")))
    if keep_rate:
        return valued.withColumnRenamed("__usd_rate", "rate_to_usd")
    return valued.drop("__usd_rate")


def clean_orders(orders: DataFrame, rates: DataFrame, fallback: float = FALLBACK_RATE) -> DataFrame:
    """Build the order fact table: valid orders valued in US dollars.

    Orphans, NULL customers, repeated order ids and exact copies all stay.
    """
    return convert_to_usd(filter_invalid_orders(orders), rates, fallback=fallback)


def with_order_day(orders: DataFrame, out: str = "order_day") -> DataFrame:
    """Add the order's calendar day as a DATE (NULL when order_date holds none)."""
    return orders.withColumn(out, order_day("order_date"))


def with_order_month(orders: DataFrame, out: str = "order_month") -> DataFrame:
    """Add the order's month as 'YYYY-MM' (NULL when order_date holds no day)."""
    return orders.withColumn(out, F.date_format(order_day("order_date"), "yyyy-MM"))


def dedup_order_records(orders: DataFrame, key: str = "order_id", ingested: str = "ingested_at") -> DataFrame:
    """Keep the most recently extracted record of each order id, all columns unchanged.

    Records equal in order id and extraction time are copies, so which of
    them survives does not matter.
    """
    w = Window.partitionBy(key).orderBy(F.col(ingested).desc_nulls_last())
    return orders.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def amount_verdict(amount: str = "total_amount"):
    """'missing_amount', 'non_positive_amount' or 'accepted' for an order's amount."""
    a = F.col(amount)
    return (
        F.when(is_missing_amount(a), F.lit("missing_amount"))
        .when(a <= 0, F.lit("non_positive_amount"))
        .otherwise(F.lit("accepted"))
    )


def quarantine_invalid_orders(orders: DataFrame, amount: str = "total_amount") -> DataFrame:
    """Every order with a ``reason``: accepted, missing_amount or non_positive_amount."""
    return orders.withColumn("reason", amount_verdict(amount))


# --- Reference SQL (DuckDB, over raw_orders and exchange_rates) ----------------------------

FILTER_INVALID_ORDERS_SQL = f"SELECT * FROM raw_orders WHERE {valid_amount_sql('total_amount')}"

ATTACH_EXCHANGE_RATE_SQL = f"""
SELECT o.order_id, o.order_date, o.currency, o.total_amount, o.ingested_at,
       {usable_rate_sql("r.rate_to_usd")} AS rate_to_usd
FROM raw_orders o LEFT JOIN exchange_rates r
  ON o.currency IS NOT DISTINCT FROM r.currency AND o.order_date IS NOT DISTINCT FROM r.date
"""


def _valued_sql(source: str) -> str:
    return f"""
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.currency, o.status, o.ingested_at,
       {round_cents_sql("o.total_amount * " + usable_rate_sql("r.rate_to_usd"))} AS usd_amount
FROM ({source}) o LEFT JOIN exchange_rates r
  ON o.currency IS NOT DISTINCT FROM r.currency AND o.order_date IS NOT DISTINCT FROM r.date
"""


CONVERT_TO_USD_SQL = _valued_sql("SELECT * FROM raw_orders")

CLEAN_ORDERS_SQL = _valued_sql(FILTER_INVALID_ORDERS_SQL)

DEDUP_ORDER_RECORDS_SQL = """
SELECT order_id, customer_id, order_date, total_amount, currency, status, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM raw_orders)
WHERE rn = 1
"""

QUARANTINE_INVALID_ORDERS_SQL = """
SELECT order_id, ingested_at, total_amount,
  CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 'missing_amount'
       WHEN total_amount <= 0 THEN 'non_positive_amount' ELSE 'accepted' END AS reason
FROM raw_orders
"""
