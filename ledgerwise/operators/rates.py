"""Exchange-rate lookups beyond the exact day.

``as_of_rate_conversion`` values an order with the most recent usable quote of
its currency from up to ``lookback_days - 1`` days before the order day to the
order day. Instead of a range join, each usable quote is spread over the days
it can serve; the latest quote date per currency and day is kept, and the
resulting table (currencies times calendar days, independent of order volume)
is broadcast after a size check.

``normalized_rate_conversion`` measures what exact-text rate matching loses:
it values every valid order twice, once on the stored currency and order-date
text and once on the normalized currency code and parsed order day, and sums
both per code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions import BASE_CURRENCY, FALLBACK_RATE, is_valid_amount, iso_day, order_day, round_cents
from ledgerwise.functions.cleaning import iso_day_sql, order_day_sql, round_cents_sql, valid_amount_sql
from ledgerwise.operators.orders import FILTER_INVALID_ORDERS_SQL
from ledgerwise.operators.joins import bounded_broadcast


def usable_quotes(rates: DataFrame) -> DataFrame:
    """Quotes with a non-NULL, non-NaN rate and a valid 'YYYY-MM-DD' date, with ``quote_day`` (DATE)."""
    rate = F.col("rate_to_usd")
    return (
        rates.withColumn("quote_day", iso_day("date"))
        .where(F.col("quote_day").isNotNull() & rate.isNotNull() & ~F.isnan(rate))
        .select("currency", "date", "quote_day", "rate_to_usd")
    )


def as_of_rate_table(rates: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Per currency and serving day: the latest usable quote date within the lookback, once per quote on it."""
    quotes = usable_quotes(rates)
    served = quotes.select(
        "currency",
        "quote_day",
        F.explode(F.sequence(F.col("quote_day"), F.date_add("quote_day", lookback_days - 1))).alias("serve_day"),
    )
    latest = served.groupBy("currency", "serve_day").agg(F.max("quote_day").alias("quote_day"))
    on_day = quotes.select(
        F.col("currency").alias("__q_currency"),
        F.col("quote_day").alias("__q_day"),
        F.col("date").alias("__asof_date"),
        F.col("rate_to_usd").alias("__asof_rate"),
    )
    joined = latest.join(
        on_day,
        F.col("currency").eqNullSafe(F.col("__q_currency")) & (F.col("quote_day") == F.col("__q_day")),
        "inner",
    )
    return joined.select(
        F.col("currency").alias("__asof_currency"),
        F.col("serve_day").alias("__asof_day"),
        "__asof_date",
        "__asof_rate",
    )


def as_of_rate_conversion(
    orders: DataFrame,
    rates: DataFrame,
    lookback_days: int = 7,
    fallback: float = FALLBACK_RATE,
) -> DataFrame:
    """Value orders at the latest usable quote of their currency within the lookback window.

    An order appears once per usable quote on that latest date; without one,
    or without an order day, it appears once at ``fallback`` with a NULL
    ``rate_date``.
    """
    table = bounded_broadcast(as_of_rate_table(rates, lookback_days))
    dated = orders.withColumn("__order_day", order_day("order_date"))
    joined = dated.join(
        table,
        F.col("currency").eqNullSafe(F.col("__asof_currency")) & (F.col("__order_day") == F.col("__asof_day")),
        "left",
    )
    rate = F.coalesce(F.col("__asof_rate"), F.lit(float(fallback)))
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "currency",
        "total_amount",
        "ingested_at",
        F.col("__asof_date").alias("rate_date"),
        rate.alias("rate_to_usd"),
        round_cents(F.col("total_amount") * rate).alias("usd_amount"),
    )


def currency_code(currency: Column | str) -> Column:
    """A stored currency as a code: spaces trimmed, upper-cased; NULL and blank become NULL."""
    code = F.upper(F.trim(F.col(currency) if isinstance(currency, str) else currency))
    return F.when(code != F.lit(""), code)


def _mean_usable_rate(quotes: DataFrame, *keys) -> DataFrame:
    """One rate per key: the mean of the key's usable quotes, so repeated quotes never multiply orders."""
    return quotes.groupBy(*keys).agg(F.avg("rate_to_usd").alias("__rate"))


def normalized_rate_conversion(
    orders: DataFrame,
    rates: DataFrame,
    base: str = BASE_CURRENCY,
    fallback: float = FALLBACK_RATE,
) -> DataFrame:
    """US-dollar value of valid orders per currency code, with exact and with normalized rate keys.

    The exact valuation matches the stored currency and order-date text to a
    quote, as the order fact table does; the normalized one matches the
    currency code (trimmed, upper-cased) and the parsed order day, so
    ``eur``, `` GBP`` or ``2024/01/31`` find their quote. Either way an
    order without a usable quote is valued at ``fallback``, and each key has
    one rate, the mean of its usable quotes. Both lookups hold currencies
    times days, independent of order volume, and are broadcast after a size
    check; the orders are only shuffled as partial aggregates per code.
    """
    quotes = usable_quotes(rates)
    rate = F.col("rate_to_usd")
    exact = _mean_usable_rate(
        rates.where(rate.isNotNull() & ~F.isnan(rate)),
        F.col("currency").alias("__x_currency"),
        F.col("date").alias("__x_date"),
    ).withColumnRenamed("__rate", "__x_rate")
    normalized = _mean_usable_rate(
        quotes.where(currency_code("currency").isNotNull()),
        currency_code("currency").alias("__n_code"),
        F.col("quote_day").alias("__n_day"),
    ).withColumnRenamed("__rate", "__n_rate")
    valid = orders.where(is_valid_amount("total_amount")).select(
        "currency",
        "order_date",
        "total_amount",
        currency_code("currency").alias("currency_code"),
        order_day("order_date").alias("__day"),
    )
    joined = valid.join(
        bounded_broadcast(exact),
        (F.col("currency") == F.col("__x_currency")) & (F.col("order_date") == F.col("__x_date")),
        "left",
    ).join(
        bounded_broadcast(normalized),
        (F.col("currency_code") == F.col("__n_code")) & (F.col("__day") == F.col("__n_day")),
        "left",
    )
    not_base = ~F.col("currency_code").eqNullSafe(F.lit(base))
    amount = F.col("total_amount")
    fallback_rate = F.lit(float(fallback))
    totals = joined.groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("valid_orders"),
        F.sum(amount).alias("local_total"),
        F.count(F.when(F.col("__x_rate").isNull() & not_base, F.lit(1))).alias("exact_fallback_rows"),
        F.count(F.when(F.col("__n_rate").isNull() & not_base, F.lit(1))).alias("normalized_fallback_rows"),
        F.round(F.sum(round_cents(amount * F.coalesce("__x_rate", fallback_rate))), 2).alias("usd_exact"),
        F.round(F.sum(round_cents(amount * F.coalesce("__n_rate", fallback_rate))), 2).alias("usd_normalized"),
    )
    return totals.withColumn(
        "usd_recovered", F.round(F.col("usd_normalized") - F.col("usd_exact"), 2)
    ).orderBy(F.col("currency_code").asc_nulls_first())


# --- Reference SQL (DuckDB) -----------------------------------------------------------------

AS_OF_RATE_CONVERSION_SQL = f"""
WITH quotes AS (
  SELECT currency, date, {iso_day_sql("date")} AS qd, rate_to_usd FROM exchange_rates
  WHERE {iso_day_sql("date")} IS NOT NULL AND rate_to_usd IS NOT NULL AND NOT isnan(rate_to_usd)),
o AS (SELECT *, {order_day_sql("order_date")} AS od FROM ({FILTER_INVALID_ORDERS_SQL})),
best AS (
  SELECT o.order_id, o.ingested_at, o.currency, o.od, max(q.qd) AS qd
  FROM o JOIN quotes q ON q.currency IS NOT DISTINCT FROM o.currency AND q.qd BETWEEN o.od - INTERVAL 6 DAY AND o.od
  GROUP BY ALL),
keyed AS (SELECT DISTINCT currency, od, qd FROM best)
SELECT o.order_id, o.customer_id, o.order_date, o.currency, o.total_amount, o.ingested_at,
       q.date AS rate_date, coalesce(q.rate_to_usd, CAST(1.0 AS DOUBLE)) AS rate_to_usd,
       {round_cents_sql("o.total_amount * coalesce(q.rate_to_usd, CAST(1.0 AS DOUBLE))")} AS usd_amount
FROM o LEFT JOIN keyed k ON k.currency IS NOT DISTINCT FROM o.currency AND k.od = o.od
LEFT JOIN quotes q ON q.currency IS NOT DISTINCT FROM k.currency AND q.qd = k.qd
"""

NORMALIZED_RATE_CONVERSION_SQL = f"""
WITH usable AS (SELECT * FROM exchange_rates WHERE rate_to_usd IS NOT NULL AND NOT isnan(rate_to_usd)),
exact AS (SELECT currency, date, avg(rate_to_usd) AS rate FROM usable GROUP BY ALL),
normalized AS (
  SELECT nullif(upper(trim(currency, ' ')), '') AS code, {iso_day_sql("date")} AS day, avg(rate_to_usd) AS rate
  FROM usable WHERE {iso_day_sql("date")} IS NOT NULL AND nullif(upper(trim(currency, ' ')), '') IS NOT NULL
  GROUP BY ALL),
valid AS (
  SELECT currency, order_date, total_amount, nullif(upper(trim(currency, ' ')), '') AS currency_code,
         {order_day_sql("order_date")} AS day
  FROM raw_orders WHERE {valid_amount_sql("total_amount")}),
valued AS (
  SELECT v.*, x.rate AS x_rate, n.rate AS n_rate FROM valid v
  LEFT JOIN exact x ON x.currency = v.currency AND x.date = v.order_date
  LEFT JOIN normalized n ON n.code = v.currency_code AND n.day = v.day),
totals AS (
  SELECT currency_code, count(*) AS valid_orders, sum(total_amount) AS local_total,
         count(*) FILTER (WHERE x_rate IS NULL AND currency_code IS DISTINCT FROM 'USD') AS exact_fallback_rows,
         count(*) FILTER (WHERE n_rate IS NULL AND currency_code IS DISTINCT FROM 'USD') AS normalized_fallback_rows,
         round(sum({round_cents_sql("total_amount * coalesce(x_rate, 1.0)")}), 2) AS usd_exact,
         round(sum({round_cents_sql("total_amount * coalesce(n_rate, 1.0)")}), 2) AS usd_normalized
  FROM valued GROUP BY currency_code)
SELECT *, round(usd_normalized - usd_exact, 2) AS usd_recovered FROM totals ORDER BY currency_code NULLS FIRST
"""
