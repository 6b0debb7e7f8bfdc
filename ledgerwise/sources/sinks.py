"""Writing cleaned tables: replace loads, CSV fallback and month-partitioned exports.

A destination is a path with a Spark data source format, or a catalog table.
Every write replaces what an earlier load left there. Row counts are taken
with an ``Observation`` on the write itself, so nothing is computed twice;
each attempt gets its own observation.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# CSV settings that make a write-then-read round trip exact: empty strings are
# written quoted and NULL unquoted, so they stay apart; no whitespace is
# trimmed; quotes are escaped by doubling; timestamps keep microseconds.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# On reading, a quoted empty field comes back as this one-character marker, so
# that it stays apart from NULL (an unquoted empty field); ``read_csv_export``
# turns the marker back into ''. Only a value made of exactly one NUL
# character would be mistaken for it.
_EMPTY_MARKER = "\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": _EMPTY_MARKER, "multiLine": "true", "mode": "FAILFAST"}

LOAD_SCHEMA = StructType([StructField("table_name", StringType()), StructField("rows_written", LongType())])
FALLBACK_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("sink", StringType()),
        StructField("rows_written", LongType()),
        StructField("error", StringType()),
    ]
)


@dataclass(frozen=True)
class Destination:
    """Where a table is written: a path in a Spark format, or a catalog table name."""

    path: str | None = None
    table: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def describe(self) -> str:
        return self.table or f"{self.fmt}:{self.path}"


def write_replace(df: DataFrame, dest: Destination, partition_by: list[str] | None = None) -> int:
    """Write ``df`` to ``dest``, replacing earlier contents, and return the rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").format(dest.fmt).options(**dest.options)
    if partition_by:
        # Static: partitions that are not written again must go, whatever the session prefers.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    if dest.table:
        writer.saveAsTable(dest.table)
    elif dest.path:
        writer.save(dest.path)
    else:
        raise ValueError("a destination needs a path or a table name")
    return int(obs.get["rows"])


def read_destination(spark: SparkSession, dest: Destination) -> DataFrame:
    """Read back what ``write_replace`` wrote to ``dest``."""
    if dest.table:
        return spark.table(dest.table)
    return spark.read.format(dest.fmt).options(**dest.options).load(dest.path)


def load_replace(
    dim: DataFrame, facts: DataFrame, dim_dest: Destination, facts_dest: Destination
) -> DataFrame:
    """Write the dimension, then the fact table, each replacing earlier contents.

    Returns one row per table with the rows written. The two writes are not
    atomic together.
    """
    rows = [
        ("dim_customers", write_replace(dim, dim_dest)),
        ("fct_orders", write_replace(facts, facts_dest)),
    ]
    return dim.sparkSession.createDataFrame(rows, LOAD_SCHEMA)


def csv_destination(folder: str, name: str) -> Destination:
    """A CSV destination with the round-trip settings, as ``folder/name``."""
    return Destination(path=os.path.join(folder, name), fmt="csv", options=dict(CSV_OPTIONS))


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export back with the same settings and an explicit schema."""
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    restored = [
        F.when(F.col(f.name) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*restored)


@dataclass
class LoadOutcome:
    table_name: str
    sink: str
    rows_written: int
    error: str | None


def load_with_fallback(
    dim: DataFrame,
    facts: DataFrame,
    dim_dest: Destination,
    facts_dest: Destination,
    csv_folder: str,
) -> list[LoadOutcome]:
    """Load both tables to their primary destinations; on any failure export both as CSV instead.

    The CSV files, with a header, go to ``csv_folder/clean_customers`` and
    ``csv_folder/clean_orders``. If the CSV export fails as well, the error
    is raised.
    """
    try:
        written = [
            ("dim_customers", write_replace(dim, dim_dest)),
            ("fct_orders", write_replace(facts, facts_dest)),
        ]
        return [LoadOutcome(name, "primary", n, None) for name, n in written]
    except Exception as primary_error:  # any failure of the primary sink triggers the export
        message = f"{type(primary_error).__name__}: {primary_error}"
        written = [
            ("dim_customers", write_replace(dim, csv_destination(csv_folder, "clean_customers"))),
            ("fct_orders", write_replace(facts, csv_destination(csv_folder, "clean_orders"))),
        ]
        return [LoadOutcome(name, "csv", n, message) for name, n in written]


def outcomes_frame(spark: SparkSession, outcomes: list[LoadOutcome]) -> DataFrame:
    """The load outcomes as a DataFrame of table_name, sink, rows_written, error."""
    return spark.createDataFrame(
        [(o.table_name, o.sink, o.rows_written, o.error) for o in outcomes], FALLBACK_SCHEMA
    )


def export_partitioned_by_month(facts: DataFrame, path: str, month: str = "order_month") -> int:
    """Write facts partitioned by ``month``, replacing only the months present in ``facts``.

    Rows without a month go to Spark's default partition. Rows are brought together by
    month first, so that each month gets few files; adaptive execution splits large months.
    Returns rows written.
    """
    obs = Observation()
    (
        facts.hint("rebalance", F.col(month))
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month)
        .parquet(path)
    )
    return int(obs.get["rows"])
