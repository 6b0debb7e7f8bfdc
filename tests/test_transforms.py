"""The cleaning transforms on small hand-built frames: phones, conversion, filters, deduplication.

Names, emails and phones below are made up for the tests.
"""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions import phone_digits
from ledgerwise.operators import customers as cust
from ledgerwise.operators import orders as ords
from ledgerwise.plans import reports

RATES = "currency string, rate_to_usd double, date string"
CONVERSION_ORDERS = "order_id bigint, order_date string, total_amount double, currency string"
CUSTOMERS = "customer_id bigint, full_name string, email string, phone string, signup_date string"
RAW_ORDERS = (
    "order_id bigint, customer_id bigint, order_date string, total_amount double, currency string, status string"
)


def _digits(spark, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"phone {dtype}")
    return [r[0] for r in df.select(phone_digits("phone")).collect()]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("+33 1 70 18 99 00", "33170189900"),
        ("020.7946.0018", "02079460018"),
        ("[0049] 30/901820", "004930901820"),
        ("ask for Jo", ""),
        ("0800-CALL-9", "08009"),
        ("\t7\n", "7"),
        ("", ""),
        (None, ""),
    ],
)
def test_phone_keeps_only_digits(spark, raw, expected):
    assert _digits(spark, [raw]) == [expected]


def test_phone_nan_in_a_double_column_is_empty(spark):
    assert _digits(spark, [float("nan")], "double") == [""]


def _usd(spark, rows, rates):
    orders = spark.createDataFrame(rows, CONVERSION_ORDERS)
    return {r.order_id: r.usd_amount for r in ords.convert_to_usd(orders, rates).collect()}


def _random_orders_and_quotes(seed):
    """A few days and currencies, so that orders meet no quote, one, several, or an unusable one."""
    rng = random.Random(seed)
    days, currencies = [f"2021-11-{d:02d}" for d in range(10, 16)], ["SEK", "sek", "CAD", "USD", "", None]
    quotes = [(rng.choice(currencies), rng.choice([rng.uniform(0.01, 3), math.nan, None]), rng.choice(days)) for _ in range(25)]
    amounts = [rng.uniform(0.01, 9_000), -rng.random(), 0.0, 1e-9, math.nan, None]
    orders = [(k, rng.choice([*days, None]), rng.choice(amounts + amounts[:1] * 4), rng.choice(currencies)) for k in range(120)]
    return orders, quotes


def _valued_one_by_one(orders, quotes):
    """Order ids with their value, once per quote of exactly their currency and day; 1.0 stands in for none."""
    out = []
    for order, day, amount, currency in orders:
        matched = [rate for c, rate, d in quotes if (c, d) == (currency, day)] or [None]
        for rate in matched:
            usable = 1.0 if rate is None or math.isnan(rate) else rate
            out.append((order, None if amount is None else round(amount * usable * 100) / 100 if amount == amount else "nan"))
    return sorted(out, key=str)


def _values(df):
    return sorted(((r.order_id, "nan" if r.usd_amount != r.usd_amount else r.usd_amount) for r in df.collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_orders_are_valued_as_one_by_one(spark, seed):
    rows, quotes = _random_orders_and_quotes(seed)
    orders, rates = spark.createDataFrame(rows, CONVERSION_ORDERS), spark.createDataFrame(quotes, RATES)
    valued = ords.convert_to_usd(orders, rates)
    assert valued.columns == [*orders.columns, "usd_amount"]
    assert _values(valued) == _valued_one_by_one(rows, quotes)
    kept = [row for row in rows if row[2] is not None and row[2] > 0]
    assert sorted(r.order_id for r in ords.filter_invalid_orders(orders).collect()) == [row[0] for row in kept]
    assert _values(ords.clean_orders(orders, rates)) == _valued_one_by_one(kept, quotes)


def test_latest_signup_wins_and_keeps_its_whole_record(spark):
    raw = spark.createDataFrame(
        [
            (31, "Ines Okafor", "ines@old.example", "0170 18 99", "2022-11-30"),
            (31, "I. Okafor-Lund", "ines@new.example", "(0)171/22", "2024-02-29"),
            (31, "Ines Okafor", None, None, "2023-12-31"),
        ],
        CUSTOMERS,
    )
    (row,) = cust.clean_customers(raw).collect()
    assert (row.full_name, row.email, row.phone) == ("I. Okafor-Lund", "ines@new.example", "017122")
    assert row.signup_date == "2024-02-29"


def test_missing_contact_gets_placeholder_and_empty_phone(spark):
    raw = spark.createDataFrame([(77, "Bo Lind", "  ", None, "2020-02-02")], CUSTOMERS)
    (row,) = cust.clean_customers(raw).collect()
    assert (row.email, row.phone) == ("unknown@domain.com", "")


# --- Edge cases of the cleaning rules -------------------------------------------------------


def test_cents_round_half_to_even_on_the_double_product(spark):
    one = spark.createDataFrame([("EUR", 1.0, "2023-05-01")], RATES)
    got = _usd(
        spark,
        [(1, "2023-05-01", 0.125, "EUR"), (2, "2023-05-01", 0.545, "EUR"), (3, "2023-05-01", 1.015, "EUR")],
        one,
    )
    assert got == {1: 0.12, 2: 0.55, 3: 1.01}


def test_unparsed_signup_beats_a_dated_one(spark):
    raw = spark.createDataFrame(
        [(1, "A", "a@x.io", "1", "2023-06-01"), (1, "A", "b@x.io", "2", "junk")], CUSTOMERS
    )
    (row,) = cust.clean_customers(raw).collect()
    assert (row.email, row.signup_date) == ("b@x.io", None)
    (report,) = reports.clv_report(cust.clean_customers(raw), _empty_facts(spark)).collect()
    assert report.customer_cohort is None


def _empty_facts(spark):
    return spark.createDataFrame([], "order_id bigint, customer_id bigint, order_date string, usd_amount double")


def test_null_ids_collapse_to_one_customer(spark):
    raw = spark.createDataFrame(
        [(None, "A", "a@x.io", "1", "2023-01-01"), (None, "B", "b@x.io", "2", "2023-02-01")], CUSTOMERS
    )
    rows = cust.clean_customers(raw).collect()
    assert len(rows) == 1 and rows[0].full_name == "B"


def test_time_of_day_breaks_same_day_ties(spark):
    raw = spark.createDataFrame(
        [(1, "A", "early@x.io", "1", "2023-03-01 09:00:00"), (1, "A", "late@x.io", "2", "2023-03-01 17:00:00")],
        CUSTOMERS,
    )
    (row,) = cust.clean_customers(raw.repartition(4)).collect()
    assert (row.email, row.signup_date) == ("late@x.io", "2023-03-01")


@pytest.mark.parametrize(
    "raw, expected",
    [("2023-02-30", None), ("", None), ("2023-01-15T10:00:00", "2023-01-15"), ("not-a-date", None), (None, None)],
)
def test_signup_dates_parse_leniently(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "signup_date string")
    assert cust.normalize_signup_date(df).first().signup_day == expected


def test_padded_real_email_is_kept_as_is(spark):
    raw = spark.createDataFrame([(1, "A", "  a@x.io ", "555", "2023-01-01")], CUSTOMERS)
    assert cust.clean_customers(raw).first().email == "  a@x.io "


def test_two_rates_on_one_day_duplicate_the_order(spark):
    rates = spark.createDataFrame([("CAD", 0.75, "2019-08-19"), ("CAD", 0.5, "2019-08-19")], RATES)
    orders = spark.createDataFrame([(6, "2019-08-19", 36.0, "CAD")], CONVERSION_ORDERS)
    assert sorted(r.usd_amount for r in ords.convert_to_usd(orders, rates).collect()) == [18.0, 27.0]


def test_null_currency_matches_a_null_currency_rate(spark):
    rates = spark.createDataFrame([(None, 0.25, "2019-08-20")], RATES)
    assert _usd(spark, [(8, "2019-08-20", 44.0, None)], rates) == {8: 11.0}


def test_case_variants_are_not_matched_and_stay_unchanged(spark):
    rates = spark.createDataFrame([("SEK", 0.1, "2019-08-21")], RATES)
    orders = spark.createDataFrame([(3, "2019-08-21", 17.0, "sek"), (4, "2019-08-21", 18.0, "SEK ")], CONVERSION_ORDERS)
    got = {r.order_id: (r.currency, r.usd_amount) for r in ords.convert_to_usd(orders, rates).collect()}
    assert got == {3: ("sek", 17.0), 4: ("SEK ", 18.0)}


def test_report_zero_fills_and_leaves_orphans_out(spark):
    dim = cust.clean_customers(
        spark.createDataFrame([(1, "A", "a@x.io", "1", "2023-01-01"), (2, "B", "b@x.io", "2", "2023-02-01")], CUSTOMERS)
    )
    facts = ords.clean_orders(
        spark.createDataFrame(
            [(10, 1, "2023-05-01", 5.0, "USD", "COMPLETED"), (11, 99, "2023-05-01", 7.0, "USD", "COMPLETED")],
            RAW_ORDERS,
        ),
        spark.createDataFrame([], RATES),
    )
    assert facts.count() == 2
    got = {r.customer_id: (r.total_orders_placed, r.lifetime_value_usd) for r in reports.clv_report(dim, facts).collect()}
    assert got == {1: (1, 5.0), 2: (0, 0.0)}


def test_nan_is_not_a_valid_amount_even_though_spark_orders_it_high(spark):
    df = spark.createDataFrame([(float("nan"),)], "total_amount double")
    assert df.where(F.col("total_amount") > 0).count() == 1
    assert ords.filter_invalid_orders(df).count() == 0
    assert math.isnan(df.first().total_amount)


def test_operators_accept_the_narrow_schemas(spark):
    rates = spark.createDataFrame([("AUD", 0.5, "2019-08-22")], RATES)
    narrow = spark.createDataFrame([(5, "2019-08-22", 64.0, "AUD")], CONVERSION_ORDERS)
    assert ords.clean_orders(narrow, rates).first().usd_amount == 32.0
    minimal = spark.createDataFrame([(5, 0.01)], "order_id bigint, total_amount double")
    assert ords.filter_invalid_orders(minimal).count() == 1
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["full_name", "email", "phone", "signup_date"]])
    ids = T.StructType([T.StructField("customer_id", T.LongType())] + schema.fields)
    assert cust.clean_customers(spark.createDataFrame([(1, "A", None, None, None)], ids)).count() == 1
