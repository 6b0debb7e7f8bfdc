"""Entry points by query name: each reads the raw tables from a folder and returns a result.

Every function takes a ``SparkSession`` and the folder holding
``raw_customers.parquet``, ``raw_orders.parquet`` and ``exchange_rates.parquet``,
and returns a DataFrame over the whole tables. Jobs that write output place
it in a new folder below the session's checkpoint root.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ledgerwise.operators import customers as cust
from ledgerwise.operators import identity
from ledgerwise.operators import orders as ords
from ledgerwise.operators import quality
from ledgerwise.operators import rates as rate_ops
from ledgerwise.plans import (
    analytics,
    demand,
    incremental,
    jobs,
    journeys,
    models,
    people,
    products,
    recommendations,
    reports,
    revaluation,
    revenue_levels,
)
from ledgerwise.session import new_location
from ledgerwise.sources.extract import RawTables, extract_table as read_checked, read_raw_tables, table_path
from ledgerwise.sources.schemas import RAW_ACQUISITIONS, RAW_ORDER_ITEMS, RAW_ORDERS, RAW_PRODUCTS
from ledgerwise.sources.sinks import Destination, load_replace as write_both, read_destination

# Extraction time that splits the initial load from the merged batches in the
# incremental jobs; their results do not depend on it.
_log = logging.getLogger(__name__)

DEFAULT_CUTOFF = "2023-01-01 00:00:00"


def _tables(spark: SparkSession, source_dir: str) -> RawTables:
    return read_raw_tables(spark, source_dir)


def _dim_and_facts(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    t = _tables(spark, source_dir)
    return cust.clean_customers(t.customers), ords.clean_orders(t.orders, t.rates)


def _clv(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, facts = _dim_and_facts(spark, source_dir)
    return reports.clv_report(dim, facts)


# --- Cleaning ----------------------------------------------------------------------


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.clean_customers(_tables(spark, source_dir).customers)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ords.clean_orders(t.orders, t.rates)


def dedup_latest_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.dedup_latest_customer(_tables(spark, source_dir).customers)


def standardize_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _tables(spark, source_dir).customers
    return cust.standardize_phone(raw).select("customer_id", "phone", "phone_digits")


def normalize_signup_date(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _tables(spark, source_dir).customers
    return cust.normalize_signup_date(raw).select("customer_id", "signup_date", "signup_day")


def fill_missing_email(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _tables(spark, source_dir).customers
    return cust.fill_missing_email(raw).select("customer_id", "email", "email_filled")


def filter_invalid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return ords.filter_invalid_orders(_tables(spark, source_dir).orders)


def attach_exchange_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ords.attach_exchange_rate(t.orders, t.rates).select(
        "order_id", "order_date", "currency", "total_amount", "ingested_at", "rate_to_usd"
    )


def convert_to_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ords.convert_to_usd(t.orders, t.rates)


def dedup_order_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return ords.dedup_order_records(_tables(spark, source_dir).orders)


# --- Quality checks ----------------------------------------------------------------


def dq_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_duplicate_customers(_tables(spark, source_dir).customers)


def dq_missing_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_missing_contact(_tables(spark, source_dir).customers)


def dq_phone_format(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_phone_format(_tables(spark, source_dir).customers)


def dq_invalid_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_invalid_amounts(_tables(spark, source_dir).orders)


def dq_missing_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_missing_currency(_tables(spark, source_dir).orders)


def dq_missing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_missing_rates(t.orders, t.rates)


def dq_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_orphan_orders(t.orders, t.customers)


def dq_duplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_duplicate_orders(_tables(spark, source_dir).orders)


def dq_duplicate_rate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_duplicate_rate_keys(_tables(spark, source_dir).rates)


def dq_rate_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_rate_gaps(_tables(spark, source_dir).rates)


def dq_currency_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_currency_variants(t.orders, t.rates)


def dq_customer_field_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_customer_field_conflicts(_tables(spark, source_dir).customers)


def order_correction_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_correction_audit(_tables(spark, source_dir).orders)


def order_defect_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.order_defect_flags(t.orders, t.customers, t.rates)


def rate_volatility_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rate_volatility_by_month(_tables(spark, source_dir).rates)


# --- Reports -------------------------------------------------------------------------


def clv_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clv(spark, source_dir)


def clv_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.clv_deciles(_clv(spark, source_dir))


def top_customers_per_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_per_cohort(_clv(spark, source_dir))


def orders_per_customer_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orders_per_customer_histogram(_clv(spark, source_dir))


def monthly_revenue_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue_by_currency(clean_orders(spark, source_dir))


def revenue_rollup_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_rollup_calendar(clean_orders(spark, source_dir))


def revenue_cube_status_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_cube_status_currency(clean_orders(spark, source_dir))


def usd_conversion_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.usd_conversion_reconciliation(t.orders, t.rates)


def fx_fallback_exposure_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.fx_fallback_exposure_by_month(t.orders, t.rates)


def revenue_restatement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.revenue_restatement_history(t.orders, t.rates)


def status_variant_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.status_variant_summary(_tables(spark, source_dir).orders)


def status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.status_summary(t.orders, ords.clean_orders(t.orders, t.rates))


def top_customers_by_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_by_orders(clean_orders(spark, source_dir))


def orphan_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, facts = _dim_and_facts(spark, source_dir)
    return reports.orphan_order_value(dim, facts)


def orders_with_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, facts = _dim_and_facts(spark, source_dir)
    return reports.orders_with_customer(dim, facts)


def cohort_revenue_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, facts = _dim_and_facts(spark, source_dir)
    return reports.cohort_revenue_matrix(dim, facts)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, facts = _dim_and_facts(spark, source_dir)
    return reports.cohort_retention(dim, facts)


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, facts = _dim_and_facts(spark, source_dir)
    return reports.customer_rfm(dim, facts)


def customer_order_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, facts = _dim_and_facts(spark, source_dir)
    return reports.customer_order_intervals(dim, facts)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, facts = _dim_and_facts(spark, source_dir)
    return reports.repeat_purchase_rate(dim, facts)


def signup_to_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, facts = _dim_and_facts(spark, source_dir)
    return reports.signup_to_first_order(dim, facts)


def rolling_7day_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rolling_7day_buyers(clean_orders(spark, source_dir))


def email_domain_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.email_domain_summary(clean_customers(spark, source_dir))


def contact_completeness_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.contact_completeness_by_cohort(clean_customers(spark, source_dir))


def late_arrival_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_arrival_summary(_tables(spark, source_dir).orders)


# --- Products and acquisition ------------------------------------------------------------


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_checked(spark, table_path(source_dir, name), name)


def order_line_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.order_line_revenue(clean_orders(spark, source_dir), _table(spark, source_dir, RAW_ORDER_ITEMS))


def dq_order_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.dq_order_total_mismatch(
        _tables(spark, source_dir).orders, _table(spark, source_dir, RAW_ORDER_ITEMS)
    )


def product_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    items, catalogue = (_table(spark, source_dir, name) for name in (RAW_ORDER_ITEMS, RAW_PRODUCTS))
    return products.product_lifetime_value(*_dim_and_facts(spark, source_dir), items, catalogue)


def clv_by_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.clv_by_acquisition(_clv(spark, source_dir), _table(spark, source_dir, RAW_ACQUISITIONS))


def basket_product_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.basket_product_rules(order_line_revenue(spark, source_dir))


def _purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = cust.clean_customers(_tables(spark, source_dir).customers)
    return recommendations.dated_purchases(order_line_revenue(spark, source_dir), dim)


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.product_demand_forecast(order_line_revenue(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommendations.product_recommendations(_purchases(spark, source_dir))


def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.purchase_sequences(_purchases(spark, source_dir))


def product_model_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replace the three product tables in ``output_dir``, or in a new folder of the shared area."""
    catalogue, items = (_table(spark, source_dir, name) for name in (RAW_PRODUCTS, RAW_ORDER_ITEMS))
    orders = _tables(spark, source_dir).orders
    root = output_dir or new_location(spark, "product_model")
    names = ("dim_products", "fct_order_lines", "rejected_order_items")
    places = {name: Destination(path=f"{root}/{name}") for name in names}
    return products.refresh_product_model(catalogue, items, orders, clean_orders(spark, source_dir), places)


# --- Analytics -------------------------------------------------------------------------


def as_of_rate_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rate_ops.as_of_rate_conversion(ords.filter_invalid_orders(t.orders), t.rates)


def normalized_rate_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rate_ops.normalized_rate_conversion(t.orders, t.rates)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_month(clean_orders(spark, source_dir))


def approx_usd_quantiles_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_usd_quantiles_by_currency(clean_orders(spark, source_dir))


def heavy_hitter_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.heavy_hitter_customers(clean_orders(spark, source_dir))


def late_order_value_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_order_value_impact(*_dim_and_facts(spark, source_dir))


def stratified_order_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stratified_order_sample(clean_orders(spark, source_dir))


def amount_outliers_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.amount_outliers_by_currency(clean_orders(spark, source_dir))


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.customer_identity_resolution(_tables(spark, source_dir).customers)


def customer_merge_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    clv = reports.clv_report(cust.clean_customers(t.customers), ords.clean_orders(t.orders, t.rates))
    return reports.customer_merge_impact(clv, identity.customer_identity_resolution(t.customers))


# --- Models ----------------------------------------------------------------------------


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, facts = _dim_and_facts(spark, source_dir)
    return models.customer_segments_kmeans(dim, facts)


def clv_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, facts = _dim_and_facts(spark, source_dir)
    return models.clv_forecast(dim, facts)


def churn_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, facts = _dim_and_facts(spark, source_dir)
    return models.churn_prediction(dim, facts)


def order_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.order_anomaly_scores(clean_orders(spark, source_dir))


# --- Incremental tables and history ------------------------------------------------------


def upsert_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    table = incremental.customer_table(spark, new_location(spark, "dim_customers"))
    return incremental.upsert_dim_customers(_tables(spark, source_dir).customers, table, DEFAULT_CUTOFF)


def upsert_fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    records = incremental.order_record_table(spark, new_location(spark, "order_records"))
    facts = Destination(path=new_location(spark, "fct_orders"))
    return incremental.upsert_fct_orders(t.orders, t.rates, records, facts, DEFAULT_CUTOFF)


def customer_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    table = incremental.history_table(spark, new_location(spark, "customer_history"))
    return incremental.maintain_scd2_history(_tables(spark, source_dir).customers, table, DEFAULT_CUTOFF)


def fx_backfill_revaluation(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Revalue the fact table in ``output_dir``, or a new folder, as the quotes of 2024 arrive in two batches."""
    t = _tables(spark, source_dir)
    path = output_dir or new_location(spark, "revalued_orders")
    return revaluation.fx_backfill_revaluation(t.orders, t.rates, path, batches=["2024-07-01"])


def text_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    raw = {"raw_customers": t.customers, "raw_orders": t.orders}
    return quality.text_format_profile({name: (raw[name], columns) for name, columns in quality.PROFILED_COLUMNS.items()})


def person_model_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replace the model's three tables in ``output_dir``, or in a new folder of the shared area."""
    root = output_dir or new_location(spark, "person_model")
    places = {name: Destination(path=f"{root}/{name}") for name in ("customer_map", "dim_people", "fct_people_orders")}
    raw = _tables(spark, source_dir).customers
    clusters = identity.customer_identity_resolution(raw)
    return people.refresh_person_model(raw, clusters, clean_orders(spark, source_dir), places)


def customer_data_retention(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Anonymise customers not heard of since ``cutoff`` in the stored dimension and history; returns the dimension."""
    t, root = _tables(spark, source_dir), output_dir or new_location(spark, "data_retention")
    tables = {"dim_customers": cust.clean_customers(t.customers), "customer_history": incremental.close_intervals(incremental.history_rows(t.customers))}
    stored = people.anonymise_expired(
        {n: (df, Destination(path=f"{root}/{n}"), Destination(path=f"{root}/{n}_anonymised")) for n, df in tables.items()},
        people.expired_customers(t.customers, t.orders, cutoff),
    )
    return stored["dim_customers"].select(*cust.CUSTOMER_COLUMNS, "expired")


def orders_with_customer_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    history = incremental.close_intervals(incremental.history_rows(_tables(spark, source_dir).customers))
    return journeys.orders_with_customer_at_purchase(clean_orders(spark, source_dir), history)


def time_to_second_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.time_to_second_order(*_dim_and_facts(spark, source_dir))


def revenue_level_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_levels.revenue_level_breaks(clean_orders(spark, source_dir))


def visit_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.visit_conversion(spark.read.parquet(table_path(source_dir, "events")))


def dimension_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental.dimension_change_log(_tables(spark, source_dir).customers, DEFAULT_CUTOFF)


# --- Extract, validate, load -----------------------------------------------------------------


def extract_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_checked(spark, table_path(source_dir, RAW_ORDERS), RAW_ORDERS)


def validate_raw_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.validate_raw_schemas(read_raw_tables(spark, source_dir, check=False))


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.row_count_audit(_tables(spark, source_dir))


def _output_destinations(spark: SparkSession, output_dir: str | None) -> tuple[Destination, Destination]:
    root = output_dir or new_location(spark, "load")
    return Destination(path=f"{root}/dim_customers"), Destination(path=f"{root}/fct_orders")


def load_replace(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replace ``dim_customers`` and ``fct_orders`` in ``output_dir``, or in a new folder of the shared area."""
    dim, facts = _dim_and_facts(spark, source_dir)
    dim_dest, facts_dest = _output_destinations(spark, output_dir)
    return write_both(dim, facts, dim_dest, facts_dest)


def etl_full_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, csv_dir: str | None = None
) -> DataFrame:
    """Replace both cleaned tables in ``output_dir`` and return the audit counts.

    If a write fails, both go to ``csv_dir`` as CSV. Either folder defaults to a new one in
    the shared area. The log says where the tables are, and warns with the error when the
    fallback was used.
    """
    dim_dest, facts_dest = _output_destinations(spark, output_dir)
    csv_folder = csv_dir or new_location(spark, "csv_fallback")
    audit, outcomes = jobs.etl_full_refresh(_tables(spark, source_dir), dim_dest, facts_dest, csv_folder)
    places = {"dim_customers": dim_dest.path, "fct_orders": facts_dest.path}
    for o in outcomes.collect():
        if o.error:
            _log.warning("%s: written as CSV under %s, because %s", o.table_name, csv_folder, o.error)
        else:
            _log.info("%s: %d rows written to %s", o.table_name, o.rows_written, places[o.table_name])
    return audit


def data_quality_exploration(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save each check's rows below ``output_dir``, or a new folder of the shared area, and count them."""
    folder = output_dir or new_location(spark, "quality_checks")
    return jobs.data_quality_exploration(_tables(spark, source_dir), folder)


def export_fct_by_month(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the facts by month to ``output_dir``, or a new folder of the shared area."""
    folder = output_dir or new_location(spark, "fct_by_month")
    return jobs.export_fct_by_month(spark, clean_orders(spark, source_dir), folder)


def quarantine_invalid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write accepted and quarantined orders apart, then return every written row with its reason."""
    root = new_location(spark, "quarantine")
    accepted, rejected = Destination(path=f"{root}/accepted"), Destination(path=f"{root}/quarantine")
    jobs.quarantine_orders(_tables(spark, source_dir).orders, accepted, rejected)
    back = read_destination(spark, accepted).withColumn("reason", F.lit("accepted")).unionByName(
        read_destination(spark, rejected)
    )
    return back.select("order_id", "ingested_at", "total_amount", "reason")
