"""Declared schemas of the raw tables and the required-column check.

The cleaning jobs need only the columns listed in ``REQUIRED_COLUMNS``; any
other column is passed through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_CUSTOMERS = "raw_customers"
RAW_ORDERS = "raw_orders"
EXCHANGE_RATES = "exchange_rates"
RAW_ORDER_ITEMS = "raw_order_items"
RAW_PRODUCTS = "raw_products"
RAW_ACQUISITIONS = "raw_acquisitions"

RAW_CUSTOMERS_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("full_name", StringType()),
        StructField("email", StringType()),
        StructField("phone", StringType()),
        StructField("signup_date", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

RAW_ORDERS_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("order_date", StringType()),
        StructField("total_amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("status", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

EXCHANGE_RATES_SCHEMA = StructType(
    [
        StructField("currency", StringType()),
        StructField("rate_to_usd", DoubleType()),
        StructField("date", StringType()),
    ]
)

DECLARED_SCHEMAS: dict[str, StructType] = {
    RAW_CUSTOMERS: RAW_CUSTOMERS_SCHEMA,
    RAW_ORDERS: RAW_ORDERS_SCHEMA,
    EXCHANGE_RATES: EXCHANGE_RATES_SCHEMA,
}

# Columns (with their lower-case Spark type names) that the cleaning jobs read.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    RAW_CUSTOMERS: [
        ("customer_id", "bigint"),
        ("full_name", "string"),
        ("email", "string"),
        ("phone", "string"),
        ("signup_date", "string"),
    ],
    RAW_ORDERS: [
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("order_date", "string"),
        ("total_amount", "double"),
        ("currency", "string"),
        ("status", "string"),
    ],
    EXCHANGE_RATES: [
        ("currency", "string"),
        ("rate_to_usd", "double"),
        ("date", "string"),
    ],
}

# The same for the tables that only the product and acquisition reports read.
REPORT_COLUMNS: dict[str, list[tuple[str, str]]] = {
    RAW_ORDER_ITEMS: [
        ("order_id", "bigint"),
        ("line_no", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "bigint"),
        ("unit_price", "double"),
    ],
    RAW_PRODUCTS: [("product_id", "bigint"), ("product_name", "string"), ("category", "string")],
    RAW_ACQUISITIONS: [("customer_id", "bigint"), ("channel", "string"), ("region", "string")],
}


def required_columns(table: str) -> list[tuple[str, str]]:
    """Columns, with their types, that the jobs read from ``table``."""
    return REQUIRED_COLUMNS.get(table) or REPORT_COLUMNS[table]


class SchemaMismatch(ValueError):
    """A raw table lacks a required column or stores it with another type."""


def column_types(df: DataFrame) -> dict[str, str]:
    """Map each column name to its lower-case Spark type name."""
    return {f.name: f.dataType.simpleString().lower() for f in df.schema.fields}


def missing_columns(df: DataFrame, table: str) -> list[str]:
    """Required columns of ``table`` that ``df`` does not have."""
    present = set(df.columns)
    return [name for name, _ in required_columns(table) if name not in present]


def require_columns(df: DataFrame, table: str) -> DataFrame:
    """Raise ``SchemaMismatch`` unless every required column of ``table`` is present with its declared type."""
    missing = missing_columns(df, table)
    if missing:
        raise SchemaMismatch(f"{table} lacks required column(s): {', '.join(missing)}")
    found = column_types(df)
    wrong = [f"{name} is {found[name]}, not {kind}" for name, kind in required_columns(table) if found[name] != kind]
    if wrong:
        raise SchemaMismatch(f"{table} has column(s) of another type: {', '.join(wrong)}")
    return df
