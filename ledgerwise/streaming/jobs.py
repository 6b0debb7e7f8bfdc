"""Streaming versions of the cleaning and monitoring jobs.

Raw extracts land as Parquet files in a folder and are read with the declared
schema, in file order. Exchange rates are a static lookup joined to each
micro-batch. Stateless jobs append to a file sink, whose commit log gives
exactly-once output across restarts. Jobs that keep totals write each
micro-batch's partial result under its batch id (``BatchLog``) or merge it into
a ``VersionedTable`` numbered by batch id, so a replayed batch replaces its own
output instead of adding to it. Late rows are never dropped: no job relies on a
watermark to expire state.

Every ``start_*`` function returns the running ``StreamingQuery``. Its ``max_files`` says how
many landed files a micro-batch takes at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from ledgerwise.functions import BASE_CURRENCY, is_space_blank, is_valid_amount, order_day
from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.operators.orders import clean_orders
from ledgerwise.plans.incremental import dimension_rows, dimension_view
from ledgerwise.plans.reports import clv_rows, late_orders
from ledgerwise.sources.batch_log import BatchLog
from ledgerwise.sources.keyed_table import VersionedTable
from ledgerwise.sources.schemas import RAW_CUSTOMERS_SCHEMA, RAW_ORDERS_SCHEMA


# Landed files that one micro-batch takes at most, so that a backlog is read in parallel.
FILES_PER_BATCH = 1000


def read_landing(
    spark: SparkSession, folder: str, schema: StructType, max_files: int
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, read with ``schema``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def _start(df: DataFrame, checkpoint: str, **kwargs) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    trigger = kwargs.pop("trigger", {"availableNow": True})
    return writer.trigger(**trigger).start(**kwargs)


def foreach_batch(df: DataFrame, checkpoint: str, fn, trigger: dict | None = None) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` for every micro-batch; by default for what has landed, then stop."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- Stateless appends ------------------------------------------------------------------


def start_clean_orders(
    spark: SparkSession, orders_landing: str, rates: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
    max_files: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append valid orders, valued in US dollars, to a Parquet fact table as raw orders land."""
    stream = read_landing(spark, orders_landing, RAW_ORDERS_SCHEMA, max_files)
    facts = clean_orders(stream, rates)
    return _start(
        facts, checkpoint, path=sink, format="parquet", outputMode="append", trigger=trigger or {"availableNow": True}
    )


def start_late_orders(
    spark: SparkSession,
    orders_landing: str,
    sink: str,
    checkpoint: str,
    threshold_days: int = 30,
    trigger: dict | None = None,
    max_files: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append raw orders that arrive more than ``threshold_days`` after their order day."""
    stream = read_landing(spark, orders_landing, RAW_ORDERS_SCHEMA, max_files)
    return _start(
        late_orders(stream, threshold_days),
        checkpoint,
        path=sink,
        format="parquet",
        outputMode="append",
        trigger=trigger or {"availableNow": True},
    )


# --- Upserted dimension -----------------------------------------------------------------


def start_customer_upsert(
    spark: SparkSession, customers_landing: str, table: VersionedTable, checkpoint: str, trigger: dict | None = None,
    max_files: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Merge each micro-batch of raw customer records into the dimension, version = batch id."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(dimension_rows(batch), batch_id)

    stream = read_landing(spark, customers_landing, RAW_CUSTOMERS_SCHEMA, max_files)
    return foreach_batch(stream, checkpoint, merge, trigger)


# --- Totals from per-batch partials -------------------------------------------------------

DAILY_PARTIAL_SCHEMA = StructType(
    [StructField("order_day", DateType()), StructField("order_rows", LongType()), StructField("usd_sum", DoubleType())]
)


def start_daily_revenue(
    spark: SparkSession, orders_landing: str, rates: DataFrame, log: BatchLog, checkpoint: str, trigger: dict | None = None,
    max_files: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Write per-batch order rows and dollars per order day; late orders update their own day."""

    def write_partial(batch: DataFrame, batch_id: int) -> None:
        dated = clean_orders(batch, rates).withColumn("order_day", order_day("order_date"))
        partial = dated.where(F.col("order_day").isNotNull()).groupBy("order_day").agg(
            F.count(F.lit(1)).alias("order_rows"), F.sum("usd_amount").alias("usd_sum")
        )
        log.write(partial, batch_id)

    stream = read_landing(spark, orders_landing, RAW_ORDERS_SCHEMA, max_files)
    return foreach_batch(stream, checkpoint, write_partial, trigger)


def daily_revenue_from_log(log: BatchLog) -> DataFrame:
    """Current daily totals: the per-batch partials summed per order day."""
    return log.read().groupBy(F.date_format("order_day", "yyyy-MM-dd").alias("order_day")).agg(
        F.sum("order_rows").cast("long").alias("order_rows"), F.round(F.sum("usd_sum"), 2).alias("usd_total")
    )


DQ_PARTIAL_SCHEMA = StructType(
    [
        StructField("ingest_day", DateType()),
        StructField("rows", LongType()),
        StructField("invalid_amounts", LongType()),
        StructField("missing_currency", LongType()),
        StructField("missing_rate", LongType()),
    ]
)


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _missing_rate_flag(orders: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    rate = F.col("rate_to_usd")
    keys = bounded_broadcast(
        rates.groupBy(F.col("currency").alias("__r_currency"), F.col("date").alias("__r_date")).agg(
            F.max(rate.isNull() | F.isnan(rate)).alias("__unusable")
        )
    )
    joined = orders.join(
        keys, (F.col("currency") == F.col("__r_currency")) & (F.col("order_date") == F.col("__r_date")), "left"
    )
    currency = F.col("currency")
    foreign = currency.isNotNull() & (currency != F.lit(base))
    flag = foreign & (F.col("__r_date").isNull() | F.coalesce(F.col("__unusable"), F.lit(False)))
    return joined.withColumn("missing_rate", flag).drop("__r_currency", "__r_date", "__unusable")


def start_dq_counts(
    spark: SparkSession, orders_landing: str, rates: DataFrame, log: BatchLog, checkpoint: str, trigger: dict | None = None,
    max_files: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Log defect counts per UTC ingest day for each micro-batch."""
    stream = read_landing(spark, orders_landing, RAW_ORDERS_SCHEMA, max_files)
    flagged = _missing_rate_flag(stream, rates).select(
        "order_id",
        utc_day(F.col("ingested_at")).alias("ingest_day"),
        (~is_valid_amount("total_amount")).cast("long").alias("__invalid"),
        is_space_blank("currency").cast("long").alias("__no_currency"),
        F.col("missing_rate").cast("long").alias("__no_rate"),
    )

    def write_partial(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("ingest_day").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("__invalid").alias("invalid_amounts"),
            F.sum("__no_currency").alias("missing_currency"),
            F.sum("__no_rate").alias("missing_rate"),
        )
        log.write(partial, batch_id)

    return foreach_batch(flagged, checkpoint, write_partial, trigger)


def first_seen_table(spark: SparkSession, root: str) -> VersionedTable:
    """When each order id was first extracted, under ``root``."""
    return VersionedTable(spark, root, lambda rows: rows.groupBy("order_id").agg(F.min("first_at").alias("first_at")))


def start_first_occurrences(
    spark: SparkSession, orders_landing: str, table: VersionedTable, checkpoint: str, trigger: dict | None = None,
    max_files: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Merge into ``table``, for each micro-batch, when each of its order ids was first extracted.

    Rows may arrive in any order, also years late, and the stream itself keeps no state. Old
    batches are folded into one, so the table holds about one row per order id.
    """
    stream = read_landing(spark, orders_landing, RAW_ORDERS_SCHEMA, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    return foreach_batch(stream.select("order_id", F.col("ingested_at").alias("first_at")), checkpoint, merge, trigger)


def dq_counts_from_logs(defects: BatchLog, firsts: VersionedTable) -> DataFrame:
    """Current defect counts per ingest day; rows beyond the first extraction of an order id are repeats."""
    names = ["rows", "invalid_amounts", "missing_currency", "missing_rate"]
    totals = defects.read().groupBy("ingest_day").agg(*[F.sum(c).cast("long").alias(c) for c in names])
    seen = firsts.read()
    if seen is None:
        seen = firsts.spark.createDataFrame([], "order_id long, first_at timestamp")
    first_days = seen.groupBy(utc_day(F.col("first_at")).alias("ingest_day")).agg(F.count(F.lit(1)).alias("first_rows"))
    return totals.join(first_days, "ingest_day", "left").select(
        "ingest_day", *names, (F.col("rows") - F.coalesce("first_rows", F.lit(0))).alias("repeated_rows")
    )


CUSTOMER_PARTIAL_SCHEMA = StructType(
    [StructField("customer_id", LongType()), StructField("order_rows", LongType()), StructField("usd_sum", DoubleType())]
)


def start_customer_order_totals(
    spark: SparkSession, orders_landing: str, rates: DataFrame, log: BatchLog, checkpoint: str, trigger: dict | None = None,
    max_files: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Per-batch fact rows and dollars per customer id from the order stream."""

    def write_partial(batch: DataFrame, batch_id: int) -> None:
        facts = clean_orders(batch, rates).where(F.col("customer_id").isNotNull())
        partial = facts.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("order_rows"), F.sum("usd_amount").alias("usd_sum")
        )
        log.write(partial, batch_id)

    stream = read_landing(spark, orders_landing, RAW_ORDERS_SCHEMA, max_files)
    return foreach_batch(stream, checkpoint, write_partial, trigger)


def clv_totals_from_state(dimension: VersionedTable, log: BatchLog) -> DataFrame:
    """Lifetime totals per cleaned customer, in no order, from the upserted dimension and the order partials.

    An order that arrived before its customer counts as soon as the customer
    is in the dimension, and a newer winning record replaces name and cohort.
    """
    dim = dimension_view(dimension.read())
    totals = log.read().groupBy("customer_id").agg(
        F.sum("order_rows").cast("long").alias("total_orders_placed"), F.sum("usd_sum").alias("usd_sum")
    )
    return clv_rows(dim, totals)


# --- Reference SQL (DuckDB): what each stream's final result must equal ------------------------

STREAM_DQ_COUNTS_SQL = """
WITH rate_keys AS (
  SELECT currency, date, bool_or(rate_to_usd IS NULL OR isnan(rate_to_usd)) AS unusable
  FROM exchange_rates GROUP BY currency, date),
flagged AS (
  SELECT CAST(o.ingested_at AS DATE) AS ingest_day,
         NOT (o.total_amount IS NOT NULL AND NOT isnan(o.total_amount) AND o.total_amount > 0) AS invalid,
         (o.currency IS NULL OR trim(o.currency, ' ') = '') AS no_currency,
         (o.currency IS NOT NULL AND o.currency <> 'USD' AND (r.date IS NULL OR r.unusable)) AS no_rate,
         row_number() OVER (PARTITION BY o.order_id ORDER BY o.ingested_at) > 1 AS repeated
  FROM raw_orders o LEFT JOIN rate_keys r ON r.currency = o.currency AND r.date = o.order_date)
SELECT ingest_day, count(*) AS rows, count(*) FILTER (WHERE invalid) AS invalid_amounts,
       count(*) FILTER (WHERE no_currency) AS missing_currency, count(*) FILTER (WHERE no_rate) AS missing_rate,
       count(*) FILTER (WHERE repeated) AS repeated_rows
FROM flagged GROUP BY 1
"""
