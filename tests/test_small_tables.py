"""Quality checks and rate normalization on small hand-built tables with the awkward rows of raw extracts."""

from datetime import datetime

from pyspark.sql import types as T
from ledgerwise.operators.rates import normalized_rate_conversion
from ledgerwise.plans.reports import fx_fallback_exposure_by_month, status_variant_summary

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
RATES = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("rate_to_usd", T.DoubleType()),
    ]
)
CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("signup_date", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
AT = datetime(2024, 1, 2, 3, 4, 5)


def _order(order_id, amount, currency):
    return (order_id, 1, "2024-01-01", amount, currency, "COMPLETED", AT)


def test_normalized_rates_recover_spelling_and_day_variants(spark):
    orders = spark.createDataFrame(
        [
            (1, 1, "2024-01-01", 100.0, "EUR", "COMPLETED", AT),
            (2, 1, "2024-01-01", 100.0, "eur", "COMPLETED", AT),
            (3, 1, "2024/01/01", 10.0, " EUR", "COMPLETED", AT),
            (4, 1, "2024-01-02", 50.0, "GBP", "COMPLETED", AT),
            (5, 1, "2024-01-01", 7.0, "USD", "COMPLETED", AT),
            (6, 1, "2024-01-01", 3.0, None, "COMPLETED", AT),
            (7, 1, "2024-01-01", 2.0, "  ", "COMPLETED", AT),
            (8, 1, "2024-01-01", -9.0, "eur", "SYSTEM_ERROR", AT),
        ],
        ORDERS,
    )
    rates = spark.createDataFrame(
        [
            ("EUR", "2024-01-01", 1.1),
            ("EUR", "2024-01-01", 1.3),
            ("gbp", "2024-01-02", 1.25),
            ("GBP", "2024-01-03", float("nan")),
            (None, "2024-01-01", 5.0),
        ],
        RATES,
    )
    got = {r.currency_code: r.asDict() for r in normalized_rate_conversion(orders, rates).collect()}
    assert set(got) == {None, "EUR", "GBP", "USD"}
    eur = got["EUR"]
    # Duplicate quotes count once, at their mean of 1.2.
    assert (eur["valid_orders"], eur["exact_fallback_rows"], eur["normalized_fallback_rows"]) == (3, 2, 0)
    assert eur["usd_exact"] == 120.0 + 100.0 + 10.0
    assert eur["usd_normalized"] == 120.0 + 120.0 + 12.0
    assert eur["usd_recovered"] == 22.0
    gbp = got["GBP"]
    assert (gbp["exact_fallback_rows"], gbp["usd_exact"], gbp["usd_normalized"]) == (1, 50.0, 62.5)
    assert (got["USD"]["exact_fallback_rows"], got["USD"]["usd_exact"]) == (0, 7.0)
    assert (got[None]["valid_orders"], got[None]["normalized_fallback_rows"], got[None]["usd_normalized"]) == (2, 2, 5.0)


def test_fallback_exposure_counts_unquoted_foreign_orders(spark):
    def row(order_id, order_date, amount, currency):
        return (order_id, 1, order_date, amount, currency, "COMPLETED", AT)

    orders = spark.createDataFrame(
        [
            row(1, "2024-01-01", 10.0, "EUR"),
            row(2, "2024-01-02", 20.0, "EUR"),
            row(3, "2024-01-03", 30.0, "EUR"),
            row(4, "2024-01-01", 99.0, "USD"),
            row(5, "2024-01-01", 5.0, None),
            row(6, "2024-01-01", -5.0, "EUR"),
            row(7, "bad-day", 7.0, "GBP"),
        ],
        ORDERS,
    )
    rates = spark.createDataFrame(
        [
            ("EUR", "2024-01-01", 1.1),
            ("EUR", "2024-01-01", 1.1),
            ("EUR", "2024-01-02", float("nan")),
        ],
        RATES,
    )
    got = [tuple(r) for r in fx_fallback_exposure_by_month(orders, rates).collect()]
    # A duplicated quote doubles its order, as in the fact table.
    assert got == [
        (None, "GBP", 1, 1, 7.0, 1.0),
        ("2024-01", None, 1, 1, 5.0, 1.0),
        ("2024-01", "EUR", 4, 2, 50.0, 0.5),
    ]


def test_status_variants_group_under_their_merged_status(spark):
    def row(order_id, amount, status):
        return (order_id, 1, "2024-01-01", amount, "USD", status, AT)

    orders = spark.createDataFrame(
        [
            row(1, 5.0, "COMPLETED"),
            row(2, 5.0, "COMPLETED"),
            row(3, 5.0, "completed"),
            row(4, -1.0, "Completed "),
            row(5, 5.0, "\tCompleted"),
            row(6, 5.0, None),
            row(7, None, "PENDING"),
        ],
        ORDERS,
    )
    got = [tuple(r) for r in status_variant_summary(orders).collect()]
    assert got == [
        (None, None, 1, 1, True),
        ("COMPLETED", "COMPLETED", 2, 2, True),
        ("COMPLETED", "\tCompleted", 1, 1, False),
        ("COMPLETED", "Completed ", 1, 0, False),
        ("COMPLETED", "completed", 1, 1, False),
        ("PENDING", "PENDING", 1, 0, True),
    ]
