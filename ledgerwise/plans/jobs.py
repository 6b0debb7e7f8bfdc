"""Batch jobs: schema validation, full refresh, audits, quality exploration, exports.

These are the actions of the library: each builds its plans from the
operators, writes its outputs, and returns a small DataFrame describing what
it did.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ledgerwise.operators import customers as cust
from ledgerwise.operators import orders as ords
from ledgerwise.operators import quality
from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.functions.cleaning import order_day_sql
from ledgerwise.operators.customers import CLEAN_CUSTOMERS_SQL
from ledgerwise.operators.orders import CLEAN_ORDERS_SQL, with_order_month
from ledgerwise.operators.quality import (
    DQ_DUPLICATE_CUSTOMERS_SQL,
    DQ_INVALID_AMOUNTS_SQL,
    DQ_MISSING_CONTACT_SQL,
    DQ_MISSING_CURRENCY_SQL,
    DQ_MISSING_RATES_SQL,
    DQ_ORPHAN_ORDERS_SQL,
    DQ_PHONE_FORMAT_SQL,
)
from ledgerwise.sources.extract import RawTables
from ledgerwise.sources.schemas import (
    EXCHANGE_RATES,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    REQUIRED_COLUMNS,
    SchemaMismatch,
    column_types,
)
from ledgerwise.sources.sinks import (
    Destination,
    export_partitioned_by_month,
    load_with_fallback,
    outcomes_frame,
    write_replace,
)

VALIDATION_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("expected_type", StringType()),
        StructField("found_type", StringType()),
        StructField("ok", BooleanType()),
    ]
)

AUDIT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows_in", LongType()),
        StructField("rows_out", LongType()),
        StructField("rows_removed", LongType()),
    ]
)

CHECK_SCHEMA = StructType(
    [
        StructField("check_id", StringType()),
        StructField("check_name", StringType()),
        StructField("offending_rows", LongType()),
    ]
)


def validate_raw_schemas(tables: RawTables) -> DataFrame:
    """One verdict per required column: expected type, stored type (NULL when missing), and ok."""
    frames = {RAW_CUSTOMERS: tables.customers, RAW_ORDERS: tables.orders, EXCHANGE_RATES: tables.rates}
    rows = []
    for table, required in REQUIRED_COLUMNS.items():
        found = column_types(frames[table])
        for column, expected in required:
            stored = found.get(column)
            rows.append((table, column, expected, stored, stored == expected))
    return tables.customers.sparkSession.createDataFrame(rows, VALIDATION_SCHEMA)


def require_valid_schemas(tables: RawTables) -> None:
    """Raise ``SchemaMismatch`` naming every required column that is missing or of another type."""
    frames = {RAW_CUSTOMERS: tables.customers, RAW_ORDERS: tables.orders, EXCHANGE_RATES: tables.rates}
    problems = []
    for table, required in REQUIRED_COLUMNS.items():
        found = column_types(frames[table])
        for column, expected in required:
            if found.get(column) != expected:
                problems.append(f"{table}.{column}: expected {expected}, found {found.get(column)}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def row_count_audit(tables: RawTables) -> DataFrame:
    """Rows in, out and removed at each extract and transform stage, computed in one Spark job.

    Every table is counted once as a one-row aggregate tagged with its name;
    the union of those counts is matched to each stage's input and output and
    grouped by stage, so all five stages come out of one job.
    """
    counted = {
        "customers": tables.customers,
        "orders": tables.orders,
        "rates": tables.rates,
        "clean_customers": cust.clean_customers(tables.customers),
        "clean_orders": ords.clean_orders(tables.orders, tables.rates),
    }
    stages = [
        ("extract_customers", "customers", "customers"),
        ("extract_orders", "orders", "orders"),
        ("extract_rates", "rates", "rates"),
        ("transform_customers", "customers", "clean_customers"),
        ("transform_orders", "orders", "clean_orders"),
    ]
    totals = None
    for name, df in counted.items():
        part = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("source"), "n")
        totals = part if totals is None else totals.unionByName(part)
    wanted = tables.customers.sparkSession.createDataFrame(
        [(stage, source, side) for stage, into, out in stages for source, side in ((into, "in"), (out, "out"))],
        "stage string, source string, side string",
    )
    joined = totals.join(F.broadcast(wanted), "source")
    audit = joined.groupBy("stage").agg(
        F.max(F.when(F.col("side") == "in", F.col("n"))).alias("rows_in"),
        F.max(F.when(F.col("side") == "out", F.col("n"))).alias("rows_out"),
    )
    return audit.select("stage", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("rows_removed"))


def etl_full_refresh(
    tables: RawTables,
    dim_dest: Destination,
    facts_dest: Destination,
    csv_folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Full refresh: validate, clean both tables, replace both outputs (CSV on failure), audit.

    Returns the audit (table_name, rows_in, rows_out, rows_removed) and the
    load outcome (table_name, sink, rows_written, error). ``rows_out`` counts
    what was written, whichever sink took it.
    """
    require_valid_schemas(tables)
    spark = tables.customers.sparkSession
    rows_in = {"dim_customers": tables.customers.count(), "fct_orders": tables.orders.count()}
    dim = cust.clean_customers(tables.customers)
    facts = ords.clean_orders(tables.orders, tables.rates)
    outcomes = load_with_fallback(dim, facts, dim_dest, facts_dest, csv_folder)
    audit = spark.createDataFrame(
        [
            (o.table_name, rows_in[o.table_name], o.rows_written, rows_in[o.table_name] - o.rows_written)
            for o in outcomes
        ],
        AUDIT_SCHEMA,
    )
    return audit, outcomes_frame(spark, outcomes)


# The check identifiers reported with each check, and the query each one runs.
QUALITY_CHECKS = [
    ("C1", "dq_duplicate_customers"),
    ("C2", "dq_missing_contact"),
    ("C3", "dq_phone_format"),
    ("O1", "dq_invalid_amounts"),
    ("O2", "dq_missing_currency"),
    ("O3", "dq_missing_rates"),
    ("O4", "dq_orphan_orders"),
]


def quality_check_results(tables: RawTables) -> dict[str, DataFrame]:
    """The seven raw-data checks by name, each a lazy DataFrame in its stated order."""
    return {
        "dq_duplicate_customers": quality.dq_duplicate_customers(tables.customers),
        "dq_missing_contact": quality.dq_missing_contact(tables.customers),
        "dq_phone_format": quality.dq_phone_format(tables.customers),
        "dq_invalid_amounts": quality.dq_invalid_amounts(tables.orders),
        "dq_missing_currency": quality.dq_missing_currency(tables.orders),
        "dq_missing_rates": quality.dq_missing_rates(tables.orders, tables.rates),
        "dq_orphan_orders": quality.dq_orphan_orders(tables.orders, tables.customers),
    }


def data_quality_exploration(tables: RawTables, output_folder: str) -> DataFrame:
    """Run the seven checks, write each one's rows (sorted) under ``output_folder/<check>``, and count them.

    Sorted results are range-partitioned, so reading the part files in name
    order gives the stated order back.
    """
    results = quality_check_results(tables)
    counts = []
    for check_id, name in QUALITY_CHECKS:
        n = write_replace(results[name], Destination(path=os.path.join(output_folder, name)))
        counts.append((check_id, name, n))
    return tables.customers.sparkSession.createDataFrame(counts, CHECK_SCHEMA)


def quarantine_orders(orders: DataFrame, accepted_dest: Destination, quarantine_dest: Destination) -> DataFrame:
    """Write accepted orders and quarantined orders (with a reason) apart; return counts per output.

    Each raw row lands in exactly one of the two outputs.
    """
    judged = ords.quarantine_invalid_orders(orders)
    accepted = judged.where(F.col("reason") == "accepted").drop("reason")
    rejected = judged.where(F.col("reason") != "accepted")
    rows = [
        ("accepted", write_replace(accepted, accepted_dest)),
        ("quarantine", write_replace(rejected, quarantine_dest)),
    ]
    schema = StructType([StructField("output", StringType()), StructField("rows_written", LongType())])
    return orders.sparkSession.createDataFrame(rows, schema)


def export_fct_by_month(spark: SparkSession, facts: DataFrame, path: str) -> DataFrame:
    """Write facts partitioned by order month and report rows and dollars per written partition."""
    monthly = with_order_month(facts)
    export_partitioned_by_month(monthly, path)
    months = monthly.select(F.col("order_month").cast("string").alias("__month")).distinct()
    written = spark.read.parquet(path).withColumn("order_month", F.col("order_month").cast("string"))
    # Months that an earlier export left in the folder are not part of this one.
    written = written.join(bounded_broadcast(months), F.col("order_month").eqNullSafe(F.col("__month")), "left_semi")
    return written.groupBy(F.col("order_month").cast("string").alias("order_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.round(F.sum("usd_amount"), 2).alias("usd_total")
    )



# --- Reference SQL (DuckDB) -----------------------------------------------------------------

ROW_COUNT_AUDIT_SQL = f"""
WITH n AS (
  SELECT (SELECT count(*) FROM raw_customers) AS c, (SELECT count(*) FROM raw_orders) AS o,
         (SELECT count(*) FROM exchange_rates) AS r,
         (SELECT count(*) FROM ({CLEAN_CUSTOMERS_SQL})) AS cc, (SELECT count(*) FROM ({CLEAN_ORDERS_SQL})) AS co)
SELECT 'extract_customers' AS stage, c AS rows_in, c AS rows_out, 0 AS rows_removed FROM n
UNION ALL SELECT 'extract_orders', o, o, 0 FROM n
UNION ALL SELECT 'extract_rates', r, r, 0 FROM n
UNION ALL SELECT 'transform_customers', c, cc, c - cc FROM n
UNION ALL SELECT 'transform_orders', o, co, o - co FROM n
"""

ETL_FULL_REFRESH_SQL = f"""
WITH n AS (
  SELECT (SELECT count(*) FROM raw_customers) AS c, (SELECT count(*) FROM raw_orders) AS o,
         (SELECT count(*) FROM ({CLEAN_CUSTOMERS_SQL})) AS cc, (SELECT count(*) FROM ({CLEAN_ORDERS_SQL})) AS co)
SELECT 'dim_customers' AS table_name, c AS rows_in, cc AS rows_out, c - cc AS rows_removed FROM n
UNION ALL SELECT 'fct_orders', o, co, o - co FROM n
"""

LOAD_REPLACE_SQL = f"""
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM ({CLEAN_CUSTOMERS_SQL})) AS rows_written
UNION ALL SELECT 'fct_orders', (SELECT count(*) FROM ({CLEAN_ORDERS_SQL}))
"""

DATA_QUALITY_EXPLORATION_SQL = f"""
SELECT 'C1' AS check_id, 'dq_duplicate_customers' AS check_name, (SELECT count(*) FROM ({DQ_DUPLICATE_CUSTOMERS_SQL})) AS offending_rows
UNION ALL SELECT 'C2', 'dq_missing_contact', (SELECT count(*) FROM ({DQ_MISSING_CONTACT_SQL}))
UNION ALL SELECT 'C3', 'dq_phone_format', (SELECT count(*) FROM ({DQ_PHONE_FORMAT_SQL}))
UNION ALL SELECT 'O1', 'dq_invalid_amounts', (SELECT count(*) FROM ({DQ_INVALID_AMOUNTS_SQL}))
UNION ALL SELECT 'O2', 'dq_missing_currency', (SELECT count(*) FROM ({DQ_MISSING_CURRENCY_SQL}))
UNION ALL SELECT 'O3', 'dq_missing_rates', (SELECT count(*) FROM ({DQ_MISSING_RATES_SQL}))
UNION ALL SELECT 'O4', 'dq_orphan_orders', (SELECT count(*) FROM ({DQ_ORPHAN_ORDERS_SQL}))
"""

EXPORT_FCT_BY_MONTH_SQL = f"""
SELECT strftime({order_day_sql("order_date")}, '%Y-%m') AS order_month, count(*) AS rows,
       round(sum(usd_amount), 2) AS usd_total
FROM ({CLEAN_ORDERS_SQL}) GROUP BY 1
"""
