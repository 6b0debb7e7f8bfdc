"""Customer cleaning: deduplication, phone digits, signup days, email fill.

``clean_customers`` builds the customer dimension: one whole raw record per
customer id (the one with the latest signup, an undated record winning), then
phones reduced to digits, blank emails filled and signup dates rewritten as
'YYYY-MM-DD'. All other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions import (
    PLACEHOLDER_EMAIL,
    filled_email,
    phone_digits,
    signup_day,
    signup_timestamp,
)
from ledgerwise.functions.cleaning import filled_email_sql, phone_digits_sql, signup_day_sql, signup_timestamp_sql

CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "phone", "signup_date", "ingested_at"]


def winner_order(
    signup: str = "signup_date",
    ingested: str = "ingested_at",
    prefer_undated: bool = True,
) -> list[Column]:
    """Sort order that puts the winning record of a customer first.

    The latest parsed signup time wins, time of day included; a record whose
    signup does not parse beats every parsed one (or loses to them when
    ``prefer_undated`` is false). Remaining ties go to the latest extraction.
    Records equal in id and extraction time are copies, so the order is total.
    """
    ts = signup_timestamp(signup)
    undated = ts.isNull()
    first = undated.desc() if prefer_undated else undated.asc()
    order = [first, ts.desc_nulls_last()]
    if ingested:
        order.append(F.col(ingested).desc_nulls_last())
    return order


def dedup_latest_customer(
    customers: DataFrame,
    key: str = "customer_id",
    signup: str = "signup_date",
    ingested: str = "ingested_at",
    prefer_undated: bool = True,
) -> DataFrame:
    """Keep one whole raw record per customer id, as ``winner_order`` ranks them.

    A top-1 window per key; Spark plans it with a partial group limit before
    the shuffle, so each task sends at most one row per key and a hot key
    cannot flood a single task.
    """
    if ingested not in customers.columns:
        ingested = ""
    w = Window.partitionBy(key).orderBy(*winner_order(signup, ingested, prefer_undated))
    return customers.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def standardize_phone(customers: DataFrame, phone: str = "phone", out: str = "phone_digits") -> DataFrame:
    """Add ``out``: the phone's Unicode decimal digits in order, '' for NULL."""
    return customers.withColumn(out, phone_digits(phone))


def normalize_signup_date(
    customers: DataFrame, signup: str = "signup_date", out: str = "signup_day"
) -> DataFrame:
    """Add ``out``: the signup date as 'YYYY-MM-DD', NULL when it does not parse."""
    return customers.withColumn(out, signup_day(signup))


def fill_missing_email(
    customers: DataFrame,
    email: str = "email",
    out: str = "email_filled",
    placeholder: str = PLACEHOLDER_EMAIL,
) -> DataFrame:
    """Add ``out``: the email, or the placeholder when it is NULL or Unicode blank."""
    return customers.withColumn(out, filled_email(email, placeholder))


def clean_customer_values(
    customers: DataFrame, placeholder: str = PLACEHOLDER_EMAIL
) -> DataFrame:
    """Clean phone, email and signup date in place, leaving the other columns unchanged."""
    return (
        customers.withColumn("signup_date", signup_day("signup_date"))
        .withColumn("phone", phone_digits("phone"))
        .withColumn("email", filled_email("email", placeholder))
    )


def clean_customers(
    raw_customers: DataFrame,
    placeholder: str = PLACEHOLDER_EMAIL,
    prefer_undated: bool = True,
) -> DataFrame:
    """Build the customer dimension: deduplicate, then clean each kept record.

    Deduplication sees the full signup time, before the time of day is dropped.
    """
    winners = dedup_latest_customer(raw_customers, prefer_undated=prefer_undated)
    return clean_customer_values(winners, placeholder)


# --- Reference SQL (DuckDB, over raw_customers) ----------------------------------------

DEDUP_LATEST_CUSTOMER_SQL = f"""
SELECT customer_id, full_name, email, phone, signup_date, ingested_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY ({signup_timestamp_sql("signup_date")} IS NULL) DESC,
             {signup_timestamp_sql("signup_date")} DESC NULLS LAST,
             ingested_at DESC) AS rn
  FROM raw_customers) WHERE rn = 1
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, full_name, {filled_email_sql("email")} AS email, {phone_digits_sql("phone")} AS phone,
       {signup_day_sql("signup_date")} AS signup_date, ingested_at
FROM ({DEDUP_LATEST_CUSTOMER_SQL})
"""

STANDARDIZE_PHONE_SQL = f"SELECT customer_id, phone, {phone_digits_sql('phone')} AS phone_digits FROM raw_customers"

NORMALIZE_SIGNUP_DATE_SQL = (
    f"SELECT customer_id, signup_date, {signup_day_sql('signup_date')} AS signup_day FROM raw_customers"
)

FILL_MISSING_EMAIL_SQL = f"SELECT customer_id, email, {filled_email_sql('email')} AS email_filled FROM raw_customers"
