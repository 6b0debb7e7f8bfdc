"""Revaluation of the order fact table when exchange rates arrive late.

An order without a rate on its day is valued at 1.0. Once the quote arrives, its value must be
mended, without writing the whole table anew. The table is therefore stored by currency and order
month, and a quote touches one such partition. Touched partitions are built again from the order
records, which a revaluation never changes, with all quotes known by then. So the table depends only
on the quotes that have arrived: not on how they were batched, nor on a batch being applied twice,
nor on a run that stopped between two partitions and was started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.operators.orders import CLEAN_ORDERS_SQL, clean_orders
from ledgerwise.session import checkpoint_root

PARTITIONS = ["rate_currency", "rate_month"]
_OTHER = "other"


def _partition(currency: str, day: str) -> list[Column]:
    """Folder labels of an order or a quote. An order has those of every quote that it matches.

    They hold only ASCII letters and digits, so that no spelling of a currency or date meets the rules
    for folder names.
    """
    letters = F.upper(F.regexp_replace(F.col(currency), "[^A-Za-z]", ""))
    month = F.when(F.col(day).rlike("^[0-9]{4}[-/][0-9]{2}"), F.regexp_replace(F.substring(day, 1, 7), "[-/]", "m"))
    return [
        F.coalesce(F.nullif(letters, F.lit("")), F.lit(_OTHER)).alias(PARTITIONS[0]),
        F.coalesce(month, F.lit(_OTHER)).alias(PARTITIONS[1]),
    ]


def _write(orders: DataFrame, rates: DataFrame, path: str, replace: str) -> None:
    """Value ``orders``, which carry their partition, and write them; large partitions get several files."""
    facts = clean_orders(orders, rates).hint("rebalance", *PARTITIONS)
    facts.write.mode("overwrite").option("partitionOverwriteMode", replace).partitionBy(*PARTITIONS).parquet(path)


def write_facts(orders: DataFrame, rates: DataFrame, path: str) -> None:
    """Write the order fact table to ``path``, valued with ``rates``, replacing what is there."""
    _write(orders.select("*", *_partition("currency", "order_date")), rates, path, "static")


def read_facts(orders: DataFrame, path: str) -> DataFrame:
    """The fact table at ``path``: the columns of the order records, and usd_amount."""
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in orders.schema] + ["usd_amount double"]
    return orders.sparkSession.read.schema(", ".join(columns)).parquet(path).drop(*PARTITIONS)


def revalue_facts(orders: DataFrame, rates: DataFrame, late: DataFrame, path: str) -> None:
    """Bring the orders that the quotes in ``late`` apply to up to date in the table at ``path``.

    ``rates`` has all quotes known by now, those in ``late`` included. Partitions without a late quote
    keep their files, and orders on days without one keep their values.
    """
    checkpoint_root(late.sparkSession)
    touched = late.select(*_partition("currency", "date")).distinct().checkpoint()
    month = F.col(PARTITIONS[1])
    first, last, other = touched.agg(F.min(month), F.max(month), F.max(month == _OTHER)).first()
    if first is None:
        return
    if not other:  # whole years, which the scan can tell from the text of either date format
        orders = orders.where((F.col("order_date") >= first[:4]) & (F.col("order_date") < str(int(last[:4]) + 1)))
    labelled = orders.select("*", *_partition("currency", "order_date"))
    _write(labelled.join(bounded_broadcast(touched), PARTITIONS, "left_semi"), rates, path, "dynamic")


def _quoted_totals(facts: DataFrame, late: DataFrame) -> DataFrame:
    """Order rows and US-dollar value per currency and order date that has a late quote."""
    keys = late.select(F.col("currency").alias("quoted"), "date").distinct()
    same = F.col("currency").eqNullSafe(F.col("quoted")) & (F.col("order_date") == F.col("date"))
    quoted = facts.join(bounded_broadcast(keys), same, "left_semi")
    return quoted.groupBy("currency", "order_date").agg(F.count(F.lit(1)).alias("orders"), F.sum("usd_amount").alias("usd"))


def fx_backfill_revaluation(
    orders: DataFrame, rates: DataFrame, path: str, first_late: str = "2024-01-01", batches: list[str] | None = None
) -> DataFrame:
    """Value orders without the quotes from ``first_late`` on, then let those arrive, and report the change.

    The table lies at ``path``. Quotes arrive in several batches, each starting at one of the dates in
    ``batches`` (one batch by default). One row per currency and order date with a late quote: valid
    orders, and their value before and after.
    """
    checkpoint_root(orders.sparkSession)
    date = F.col("date")
    late = rates.where(date >= first_late)
    write_facts(orders, rates.where(~(date >= first_late)), path)
    before = _quoted_totals(read_facts(orders, path), late).checkpoint()
    starts = [first_late, *sorted(b for b in batches or [] if b > first_late)]
    for start, end in zip(starts, [*starts[1:], None], strict=True):
        known = rates if end is None else rates.where(date < end)
        revalue_facts(orders, known, known.where(date >= start), path)
    after = _quoted_totals(read_facts(orders, path), late).select(
        F.col("currency").alias("c"), F.col("order_date").alias("d"), F.col("usd").alias("final")
    )
    return before.join(after, F.col("currency").eqNullSafe(F.col("c")) & (F.col("order_date") == F.col("d"))).select(
        "currency",
        "order_date",
        "orders",
        F.round("usd", 2).alias("usd_before"),
        F.round("final", 2).alias("usd_after"),
    )


# --- Reference SQL (DuckDB) ---------------------------------------------------------

FX_BACKFILL_REVALUATION_SQL = f"""
WITH late AS (SELECT DISTINCT currency, date FROM exchange_rates WHERE date >= '2024-01-01'),
first_table AS ({CLEAN_ORDERS_SQL.replace("exchange_rates", "(SELECT * FROM exchange_rates WHERE date < '2024-01-01')")}),
final_table AS ({CLEAN_ORDERS_SQL}),
earlier AS (SELECT currency, order_date, count(*) AS orders, sum(usd_amount) AS usd FROM first_table GROUP BY ALL),
later AS (SELECT currency, order_date, sum(usd_amount) AS usd FROM final_table GROUP BY ALL)
SELECT e.currency, e.order_date, e.orders, round(e.usd, 2) AS usd_before, round(l.usd, 2) AS usd_after
FROM earlier e
JOIN later l ON e.currency IS NOT DISTINCT FROM l.currency AND e.order_date = l.order_date
JOIN late q ON e.currency IS NOT DISTINCT FROM q.currency AND e.order_date = q.date
"""
