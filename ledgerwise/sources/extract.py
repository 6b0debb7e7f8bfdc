"""Reading the raw tables.

A source is a Parquet file or directory, a catalog table, or any format Spark
reads. Reading resolves the schema at once, so a missing source or a missing
required column fails before any rows are produced. Nothing is trimmed, cast
or filtered: the rows come back exactly as stored.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.sources.schemas import (
    EXCHANGE_RATES,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    REPORT_COLUMNS,
    REQUIRED_COLUMNS,
    require_columns,
)


class SourceNotFound(FileNotFoundError):
    """The named source does not exist."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_path(source_dir: str, table: str) -> str:
    """Location of a raw table stored as Parquet under ``source_dir``."""
    return os.path.join(source_dir, f"{table}.parquet")


def extract_table(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    check: bool = True,
    **options: str,
) -> DataFrame:
    """Read one raw table in full, checking that it exists and has its declared columns and types.

    ``table`` names which raw table this is (``raw_customers``, ``raw_orders``,
    ``raw_products``, ...) and selects the required-column check. The stored
    schema is kept, so extra columns pass through. With ``check`` off, a table of
    any schema is read, for jobs that report on schemas.
    """
    if table not in REQUIRED_COLUMNS and table not in REPORT_COLUMNS:
        raise ValueError(f"unknown raw table {table!r}")
    if not _exists(spark, path):
        raise SourceNotFound(f"source of {table} not found: {path}")
    df = spark.read.format(fmt).options(**options).load(path)
    return require_columns(df, table) if check else df


def extract_catalog_table(spark: SparkSession, name: str, table: str) -> DataFrame:
    """Read a raw table registered in the catalog, with the same checks as ``extract_table``."""
    if not spark.catalog.tableExists(name):
        raise SourceNotFound(f"source of {table} not found in the catalog: {name}")
    return require_columns(spark.table(name), table)


@dataclass(frozen=True)
class RawTables:
    """The three raw inputs of the cleaning jobs."""

    customers: DataFrame
    orders: DataFrame
    rates: DataFrame


def read_raw_tables(spark: SparkSession, source_dir: str, check: bool = True) -> RawTables:
    """Read raw_customers, raw_orders and exchange_rates stored as Parquet under ``source_dir``."""
    return RawTables(
        *(
            extract_table(spark, table_path(source_dir, name), name, check=check)
            for name in (RAW_CUSTOMERS, RAW_ORDERS, EXCHANGE_RATES)
        )
    )


# Reference SQL (DuckDB): the raw order table exactly as stored.
EXTRACT_RAW_ORDERS_SQL = "SELECT * FROM raw_orders"
