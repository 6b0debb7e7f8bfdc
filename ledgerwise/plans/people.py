"""Jobs on the people behind customer records: one customer per person, and data retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions import PLACEHOLDER_EMAIL
from ledgerwise.operators.customers import CLEAN_CUSTOMERS_SQL, CUSTOMER_COLUMNS, clean_customer_values, winner_order
from ledgerwise.operators.joins import skew_safe_join
from ledgerwise.plans.reports import clv_report
from ledgerwise.sources.sinks import Destination, read_destination, write_replace


def refresh_person_model(
    customers: DataFrame, clusters: DataFrame, facts: DataFrame, places: dict[str, Destination]
) -> DataFrame:
    """Write the model with one customer per person, and return each person's lifetime value.

    ``clusters`` gives the cluster_id of every customer_id. ``places`` names where customer_map,
    dim_people and fct_people_orders go; each replaces what is there. One whole record speaks for a
    person, chosen as among the records of one id; of records still tied, that of the smallest id.
    Orders of unknown customers stay as they are.
    """
    spark = customers.sparkSession
    write_replace(clusters.select("customer_id", "cluster_id"), places["customer_map"])
    people = read_destination(spark, places["customer_map"])
    best = Window.partitionBy("cluster_id").orderBy(*winner_order(), "customer_id")
    winners = customers.join(people, "customer_id").withColumn("place", F.row_number().over(best)).where("place = 1")
    winners = winners.withColumn("customer_id", F.col("cluster_id")).select(*CUSTOMER_COLUMNS)
    write_replace(clean_customer_values(winners), places["dim_people"])
    # Most ids stand for a person of their own; only the others change in the facts.
    moved = people.where("customer_id <> cluster_id")
    owned = skew_safe_join(facts, moved, "customer_id", "left")
    owned = owned.withColumn("customer_id", F.coalesce("cluster_id", "customer_id")).select(*facts.columns)
    write_replace(owned, places["fct_people_orders"])
    merged = people.groupBy(F.col("cluster_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("merged_ids"))
    report = clv_report(*(read_destination(spark, places[name]) for name in ("dim_people", "fct_people_orders")))
    return report.join(merged, "customer_id").select(
        "customer_id", "merged_ids", *[c for c in report.columns if c != "customer_id"]
    )


def expired_customers(customers: DataFrame, orders: DataFrame, cutoff: str) -> DataFrame:
    """Customer ids without a record or an order extracted at or after ``cutoff`` (UTC)."""
    start = F.to_timestamp(F.lit(f"{cutoff}+00:00"))
    recent = [df.where(F.col("ingested_at") >= start).select("customer_id") for df in (customers, orders)]
    known = customers.select("customer_id").distinct()
    return known.join(recent[0].union(recent[1]).distinct(), "customer_id", "left_anti")


def anonymise_expired(
    tables: dict[str, tuple[DataFrame, Destination, Destination]], expired: DataFrame
) -> dict[str, DataFrame]:
    """Write each table in full, then without the personal data of ``expired`` customers.

    ``tables`` gives, by name, a table with customer_id, full_name, email and phone, its destination, and
    a second one for the anonymised rows on their way there. Afterwards no file of either holds an old
    value. A stopped run can be repeated from the start. Returns the stored tables with ``expired``.
    """
    stored = {}
    for name, (table, place, passage) in tables.items():
        spark = table.sparkSession
        write_replace(table, place)
        gone = expired.select("customer_id", F.lit(True).alias("expired"))
        found = read_destination(spark, place).join(gone, "customer_id", "left")
        found = found.withColumn("expired", F.coalesce("expired", F.lit(False)))
        blank = {"full_name": F.lit(None).cast("string"), "email": F.lit(PLACEHOLDER_EMAIL), "phone": F.lit("")}
        found = found.withColumns({c: F.when(F.col("expired"), v).otherwise(F.col(c)) for c, v in blank.items()})
        write_replace(found, passage)
        write_replace(read_destination(spark, passage), place)
        stored[name] = read_destination(spark, place)
    return stored


# --- Reference SQL (DuckDB) ---------------------------------------------------------

CUSTOMER_DATA_RETENTION_SQL = f"""
WITH recent AS (
  SELECT customer_id FROM raw_customers WHERE ingested_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
  UNION SELECT customer_id FROM raw_orders WHERE ingested_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00'),
c AS (SELECT *, customer_id NOT IN (SELECT customer_id FROM recent WHERE customer_id IS NOT NULL) AS expired
      FROM ({CLEAN_CUSTOMERS_SQL}))
SELECT customer_id, CASE WHEN NOT expired THEN full_name END AS full_name,
       CASE WHEN expired THEN '{PLACEHOLDER_EMAIL}' ELSE email END AS email,
       CASE WHEN expired THEN '' ELSE phone END AS phone, signup_date, ingested_at, expired
FROM c
"""
