"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
import decimal

TABLES = (
    "raw_customers",
    "raw_orders",
    "exchange_rates",
    "raw_order_items",
    "raw_products",
    "raw_acquisitions",
    "events",
)


class Result:
    """Column names and rows of a reference query."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def duckdb_result(folder: str, sql: str, tables: tuple[str, ...] | list[str] = TABLES) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet{suffix(folder, t)}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def suffix(folder: str, table: str) -> str:
    """Spark writes a table as a folder of files."""
    return "/*.parquet" if os.path.isdir(f"{folder}/{table}.parquet") else ""


def norm_value(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return (3, v.isoformat())
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, datetime.date):
        return (3, v.isoformat())
    if isinstance(v, decimal.Decimal):
        return (2, float(v))
    if hasattr(v, "item"):
        return norm_value(v.item())
    if isinstance(v, bool):
        return (4, int(v))
    if isinstance(v, int):
        return (2, float(v))
    return (5, str(v))


def _rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in rec) for rec in rows]
    return sorted(out, key=lambda r: tuple((k, str(x)) for k, x in r))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected: Result, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same column names and the same multiset of rows, numbers within tolerance."""
    got = spark_df.collect()
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, expected.columns)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g, e = _rows(got), _rows(expected.rows)
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(a, b, rel, abs_tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
