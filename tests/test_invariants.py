"""Invariants of the cleaning jobs over whole tables, and the shape of their physical plans."""

import pytest
from pyspark.sql import functions as F

from ledgerwise import runs
from ledgerwise.operators import customers as cust
from ledgerwise.operators import orders as ords
from ledgerwise.plans import reports
from ledgerwise.sources.extract import read_raw_tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, spark, data_root):
    return read_raw_tables(spark, f"{data_root}/{request.param}")


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_customer_cleaning_is_idempotent_with_unique_ids(tables):
    once = cust.clean_customers(tables.customers)
    assert once.count() == once.select("customer_id").distinct().count()
    assert once.count() == tables.customers.select("customer_id").distinct().count()
    assert _same_rows(cust.clean_customers(once), once)


def test_conversion_keeps_row_count_when_rate_keys_are_unique(tables):
    unique_rates = tables.rates.dropDuplicates(["currency", "date"])
    assert ords.convert_to_usd(tables.orders, unique_rates).count() == tables.orders.count()


def test_lifetime_order_counts_add_up_to_owned_facts(tables):
    dim = cust.clean_customers(tables.customers)
    facts = ords.clean_orders(tables.orders, tables.rates)
    owned = facts.join(dim.select("customer_id"), "customer_id", "left_semi").count()
    total = reports.clv_report(dim, facts).agg(F.sum("total_orders_placed")).first()[0]
    assert total == owned


def test_report_does_not_depend_on_partitioning(tables):
    def clv(customers, orders):
        return reports.clv_report(cust.clean_customers(customers), ords.clean_orders(orders, tables.rates))

    base = clv(tables.customers, tables.orders)
    shuffled = clv(tables.customers.repartition(7), tables.orders.repartition(5, "order_date"))
    assert _same_rows(base, shuffled)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plans_stay_on_the_jvm(tables):
    dim = cust.clean_customers(tables.customers)
    facts = ords.clean_orders(tables.orders, tables.rates)
    for df in (dim, facts, reports.clv_report(dim, facts)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rates_are_broadcast_and_orders_not_shuffled(tables):
    plan = _plan(ords.clean_orders(tables.orders, tables.rates))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_customer_cleaning_shuffles_once(tables):
    plan = _plan(cust.clean_customers(tables.customers))
    assert plan.count("Exchange hashpartitioning") == 1


DIAGNOSTICS = [
    "dq_duplicate_customers",
    "dq_missing_contact",
    "dq_phone_format",
    "dq_invalid_amounts",
    "dq_missing_currency",
    "dq_missing_rates",
    "dq_orphan_orders",
    "dq_duplicate_orders",
    "dq_duplicate_rate_keys",
    "dq_rate_gaps",
    "dq_currency_variants",
    "dq_customer_field_conflicts",
]


@pytest.mark.parametrize("name", DIAGNOSTICS)
def test_every_diagnostic_finds_rows_in_the_raw_tables(spark, data_root, name):
    assert getattr(runs, name)(spark, f"{data_root}/sf0.001").count() > 0


def test_rolling_buyers_shuffle_pairs_and_day_counts_only(tables):
    facts = ords.clean_orders(tables.orders, tables.rates)
    plan = _plan(reports.rolling_7day_buyers(facts))
    # Distinct (customer, day) pairs, the per-customer window, the per-day count.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Join" not in plan
