"""Incrementally maintained tables: customer dimension, order facts, history and change log.

Customers, order records and the customer history are kept as ``VersionedTable``s. A merge
writes its own batch; one winner per key is kept by the same rule as in the batch
cleaning job, so the result after any sequence of batches equals a full rebuild, and
a merge that is rerun gives the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions import signup_timestamp
from ledgerwise.functions.cleaning import (
    filled_email_sql,
    phone_digits_sql,
    round_cents_sql,
    signup_day_sql,
    usable_rate_sql,
    valid_amount_sql,
)
from ledgerwise.operators.customers import (
    CLEAN_CUSTOMERS_SQL,
    CUSTOMER_COLUMNS,
    clean_customer_values,
    clean_customers,
)
from ledgerwise.operators.orders import DEDUP_ORDER_RECORDS_SQL, clean_orders, dedup_order_records
from ledgerwise.sources.keyed_table import VersionedTable
from ledgerwise.sources.sinks import Destination, read_destination, write_replace

_SIGNUP_TS = "signup_ts"


# --- Customer dimension -----------------------------------------------------------


def dimension_rows(raw_customers: DataFrame) -> DataFrame:
    """Raw customer records as dimension rows: cleaned values plus the full parsed signup time.

    The stored signup time lets a later merge compare a new record with the
    stored winner down to the time of day, after ``signup_date`` has been cut
    to the day.
    """
    with_ts = raw_customers.select(*CUSTOMER_COLUMNS).withColumn(_SIGNUP_TS, signup_timestamp("signup_date"))
    return clean_customer_values(with_ts)


def keep_dimension_winners(rows: DataFrame) -> DataFrame:
    """One row per customer id: an unparsed signup first, then the latest signup time, then the latest extraction."""
    ts = F.col(_SIGNUP_TS)
    w = Window.partitionBy("customer_id").orderBy(
        ts.isNull().desc(), ts.desc_nulls_last(), F.col("ingested_at").desc_nulls_last()
    )
    return rows.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def customer_table(spark: SparkSession, root: str) -> VersionedTable:
    """The stored customer dimension under ``root``."""
    return VersionedTable(spark, root, keep_dimension_winners)


def dimension_view(stored: DataFrame) -> DataFrame:
    """The customer dimension as readers see it: the stored rows without the comparison column."""
    return stored.select(*CUSTOMER_COLUMNS)


def ingest_batches(raw: DataFrame, cutoff: str, batches: int) -> list[DataFrame]:
    """Rows before ``cutoff`` first, then rows at or after it in ``batches`` slices of extraction time.

    Slice bounds come from approximate quantiles of ``ingested_at``, so every
    row falls in exactly one slice whatever the bounds are.
    """
    ts = F.col("ingested_at")
    start = F.to_timestamp(F.lit(cutoff))
    initial = raw.where(ts < start)
    later = raw.where(ts >= start)
    if batches <= 1:
        return [initial, later]
    micros = later.select(F.unix_micros(ts).cast("double").alias("__m"))
    probs = [i / batches for i in range(1, batches)]
    bounds = sorted(set(micros.approxQuantile("__m", probs, 0.001)))
    slices = []
    lower = None
    for b in bounds + [None]:
        m = F.unix_micros(ts)
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (m > F.lit(int(lower)))
        if b is not None:
            cond = cond & (m <= F.lit(int(b)))
        slices.append(later.where(cond))
        lower = b
    return [initial] + slices


def upsert_dim_customers(raw_customers: DataFrame, table: VersionedTable, cutoff: str, batches: int = 3) -> DataFrame:
    """Build the dimension from records before ``cutoff``, then merge later records in batches.

    Version 0 is the initial build; merge ``i`` writes version ``i``.
    Returns the dimension after the last merge.
    """
    parts = ingest_batches(raw_customers, cutoff, batches)
    for version, batch in enumerate(parts):
        table.merge(dimension_rows(batch), version)
    return dimension_view(table.read(len(parts) - 1))


# --- Order facts --------------------------------------------------------------------


def order_record_table(spark: SparkSession, root: str) -> VersionedTable:
    """The latest extracted record of every order id, under ``root``."""
    return VersionedTable(spark, root, dedup_order_records)


def upsert_fct_orders(
    raw_orders: DataFrame,
    rates: DataFrame,
    records: VersionedTable,
    facts: Destination,
    cutoff: str,
    batches: int = 3,
) -> DataFrame:
    """Maintain the order fact table keyed by order id; a newer record replaces the older one.

    ``records`` holds the latest record of every order id, valid or not, so an
    invalid correction removes the order from the facts and an older record
    arriving later cannot bring it back. After the last merge ``facts`` is replaced from
    the records: valid ones only, valued as the cleaning job does.
    """
    parts = ingest_batches(raw_orders, cutoff, batches)
    for version, batch in enumerate(parts):
        records.merge(batch, version)
    write_replace(clean_orders(records.read(len(parts) - 1), rates), facts)
    return read_destination(raw_orders.sparkSession, facts)


# --- History and change log -----------------------------------------------------------


def history_rows(raw_customers: DataFrame) -> DataFrame:
    """Raw customer records as history rows: cleaned values, each still current."""
    cleaned = clean_customer_values(raw_customers.select(*CUSTOMER_COLUMNS)).withColumnRenamed("ingested_at", "valid_from")
    return cleaned.withColumns({"valid_to": F.lit(None).cast("timestamp"), "is_current": F.lit(True)})


def close_intervals(rows: DataFrame) -> DataFrame:
    """One validity interval per distinct record, in extraction order per customer.

    A newer record closes the interval before it. A record that arrives late splits the interval
    it falls into, and one that is already there changes nothing.
    """
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    history = rows.dropDuplicates(["customer_id", "valid_from"]).withColumn("valid_to", F.lead("valid_from").over(w))
    return history.select(
        "customer_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "full_name",
        "email",
        "phone",
        "signup_date",
    )


def history_table(spark: SparkSession, root: str) -> VersionedTable:
    """The stored customer history under ``root``."""
    return VersionedTable(spark, root, close_intervals)


def maintain_scd2_history(raw_customers: DataFrame, table: VersionedTable, cutoff: str, batches: int = 3) -> DataFrame:
    """Write the history of records before ``cutoff``, then merge later records in batches; returns the last version."""
    parts = ingest_batches(raw_customers, cutoff, batches)
    for version, batch in enumerate(parts):
        table.merge(history_rows(batch), version)
    return table.read(len(parts) - 1)


def dimension_change_log(raw_customers: DataFrame, cutoff: str) -> DataFrame:
    """Customers added, or whose cleaned record changed, once records from ``cutoff`` on are included."""
    before = clean_customers(raw_customers.where(F.col("ingested_at") < F.to_timestamp(F.lit(cutoff))))
    after = clean_customers(raw_customers)
    compared = ["full_name", "email", "phone", "signup_date", "ingested_at"]
    old = before.select("customer_id", *[F.col(c).alias(f"__old_{c}") for c in compared]).withColumn(
        "__had", F.lit(True)
    )
    joined = after.join(old, "customer_id", "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"__old_{c}"))
    change = F.when(F.col("__had").isNull(), F.lit("inserted")).when(~same, F.lit("updated"))
    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("customer_id", "change", *compared[:-1], "ingested_at")
    )


# --- Reference SQL (DuckDB) -----------------------------------------------------------------

# Merging in batches must give the batch cleaning result, whatever the cutoff.
UPSERT_DIM_CUSTOMERS_SQL = CLEAN_CUSTOMERS_SQL

UPSERT_FCT_ORDERS_SQL = f"""
WITH latest AS ({DEDUP_ORDER_RECORDS_SQL}),
valid AS (SELECT * FROM latest WHERE {valid_amount_sql("total_amount")})
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.currency, o.status, o.ingested_at,
       {round_cents_sql("o.total_amount * " + usable_rate_sql("r.rate_to_usd"))} AS usd_amount
FROM valid o LEFT JOIN exchange_rates r
  ON o.currency IS NOT DISTINCT FROM r.currency AND o.order_date IS NOT DISTINCT FROM r.date
"""

CUSTOMER_SCD2_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (customer_id, ingested_at) * FROM raw_customers)
SELECT customer_id, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS valid_to,
       lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) IS NULL AS is_current,
       full_name, {filled_email_sql("email")} AS email, {phone_digits_sql("phone")} AS phone,
       {signup_day_sql("signup_date")} AS signup_date
FROM d
"""


def _dimension_change_log_sql(cutoff: str) -> str:
    before = CLEAN_CUSTOMERS_SQL.replace(
        "FROM raw_customers", f"FROM (SELECT * FROM raw_customers WHERE ingested_at < TIMESTAMPTZ '{cutoff}+00')"
    )
    return f"""
WITH new AS ({CLEAN_CUSTOMERS_SQL}), old AS ({before})
SELECT n.customer_id, CASE WHEN o.customer_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       n.full_name, n.email, n.phone, n.signup_date, n.ingested_at
FROM new n LEFT JOIN old o ON o.customer_id = n.customer_id
WHERE o.customer_id IS NULL
   OR n.full_name IS DISTINCT FROM o.full_name OR n.email IS DISTINCT FROM o.email
   OR n.phone IS DISTINCT FROM o.phone OR n.signup_date IS DISTINCT FROM o.signup_date
   OR n.ingested_at IS DISTINCT FROM o.ingested_at
"""


DIMENSION_CHANGE_LOG_SQL = _dimension_change_log_sql("2023-01-01 00:00:00")
