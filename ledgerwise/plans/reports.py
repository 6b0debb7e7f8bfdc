"""Reports over the customer dimension and the order fact table.

Every report that relates orders to customers first aggregates the facts per
customer (or per customer and month), then joins the much smaller result to
the dimension. The join never sees the raw order rows, so an account that
places a large share of all orders cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions import (
    BASE_CURRENCY,
    PLACEHOLDER_EMAIL,
    cohort_of,
    days_late,
    is_valid_amount,
    order_day,
    round_cents,
)
from ledgerwise.functions.cleaning import order_day_sql, round_cents_sql, usable_rate_sql, valid_amount_sql
from ledgerwise.operators.customers import CLEAN_CUSTOMERS_SQL
from ledgerwise.operators.joins import skew_safe_join
from ledgerwise.operators.orders import (
    CLEAN_ORDERS_SQL,
    FILTER_INVALID_ORDERS_SQL,
    attach_exchange_rate,
    clean_orders,
    filter_invalid_orders,
)
from ledgerwise.operators.ranking import global_position
from ledgerwise.session import checkpoint_root

_UNICODE_TRIM = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _usd_total(col: str = "usd_amount", name: str = "usd_total") -> Column:
    return F.round(F.sum(col), 2).alias(name)


def _dated(facts: DataFrame) -> DataFrame:
    """Fact rows that carry an order day, with ``order_day`` (DATE) added."""
    return facts.withColumn("order_day", order_day("order_date")).where(F.col("order_day").isNotNull())


def _customer_keys(dim: DataFrame) -> DataFrame:
    return dim.select("customer_id")


def unicode_trim(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _UNICODE_TRIM, "")


# --- Lifetime value -------------------------------------------------------------


def customer_totals(facts: DataFrame) -> DataFrame:
    """Per customer id: number of fact rows and their US-dollar sum (partial aggregation first)."""
    return facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders_placed"),
        F.sum("usd_amount").alias("usd_sum"),
    )


def clv_rows(dim: DataFrame, totals: DataFrame) -> DataFrame:
    """Lifetime value from per-customer totals (customer_id, total_orders_placed, usd_sum), in no order."""
    joined = dim.select("customer_id", "full_name", "signup_date").join(totals, "customer_id", "left")
    return joined.select(
        "customer_id",
        "full_name",
        F.coalesce(F.col("total_orders_placed"), F.lit(0)).cast("long").alias("total_orders_placed"),
        F.round(F.coalesce(F.col("usd_sum"), F.lit(0.0)), 2).alias("lifetime_value_usd"),
        cohort_of("signup_date").alias("customer_cohort"),
    )


def clv_report(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Customer lifetime value, highest first; ties by customer id.

    One row per dimension customer, zeros for those without orders. Orphan
    and NULL-customer facts are left out. Facts are aggregated per customer
    before the join, which is exact because dimension ids are unique.
    """
    rows = clv_rows(dim, customer_totals(facts.where(F.col("customer_id").isNotNull())))
    return rows.orderBy(F.col("lifetime_value_usd").desc(), F.col("customer_id").asc())


def customer_merge_impact(clv: DataFrame, clusters: DataFrame) -> DataFrame:
    """How each customer's lifetime value would change if ids sharing an email counted as one person.

    ``clusters`` is the output of identity resolution (customer_id,
    cluster_id, cluster_size). Only customers in clusters of two or more ids
    are listed, each with its own order count and value and its cluster's
    totals; ``value_change_usd`` is what merging would add to its value.
    Cluster totals are partial aggregates; they are joined back with the
    salted join, because one widely shared address can put many ids into a
    single cluster.
    """
    shared = clusters.where(F.col("cluster_size") > 1)
    members = clv.select("customer_id", "total_orders_placed", "lifetime_value_usd").join(
        shared, "customer_id", "inner"
    )
    totals = members.groupBy("cluster_id").agg(
        F.sum("total_orders_placed").alias("cluster_orders"),
        F.sum("lifetime_value_usd").alias("__cluster_value"),
    )
    joined = skew_safe_join(members, totals, "cluster_id", "inner")
    return joined.select(
        "customer_id",
        "cluster_id",
        "cluster_size",
        "total_orders_placed",
        "lifetime_value_usd",
        "cluster_orders",
        F.round("__cluster_value", 2).alias("cluster_value_usd"),
        F.round(F.col("__cluster_value") - F.col("lifetime_value_usd"), 2).alias("value_change_usd"),
    ).orderBy("cluster_id", "customer_id")


def clv_deciles(clv: DataFrame) -> DataFrame:
    """Lifetime-value decile of every customer, decile 1 holding the highest values.

    Positions come from a distributed global sort, not a single-partition window.
    """
    order = [F.col("lifetime_value_usd").desc(), F.col("customer_id").asc()]
    ranked = global_position(
        clv.select("customer_id", "lifetime_value_usd"), order, "__pos", total_out="__n"
    )
    return ranked.select(
        "customer_id",
        "lifetime_value_usd",
        F.ceil(F.lit(10) * F.col("__pos") / F.col("__n")).cast("int").alias("decile"),
    )


def top_customers_per_cohort(clv: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-value customers of each signup cohort (a top-k report).

    A row-number window capped at ``k``; Spark keeps at most ``k`` rows per
    cohort in each task before the shuffle, so a large cohort costs no more.
    """
    w = Window.partitionBy("customer_cohort").orderBy(
        F.col("lifetime_value_usd").desc(), F.col("customer_id").asc()
    )
    return (
        clv.where(F.col("customer_cohort").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "customer_cohort",
            F.col("rank").cast("int").alias("rank"),
            "customer_id",
            "lifetime_value_usd",
            "total_orders_placed",
        )
    )


def orders_per_customer_histogram(clv: DataFrame) -> DataFrame:
    """How many customers have each number of valid order rows, zero included."""
    return clv.groupBy(F.col("total_orders_placed").alias("order_rows")).agg(
        F.count(F.lit(1)).alias("customers")
    )


# --- Revenue -------------------------------------------------------------------


def monthly_revenue_by_currency(facts: DataFrame) -> DataFrame:
    """Monthly order rows, local total and US-dollar total per currency as recorded."""
    dated = _dated(facts)
    return dated.groupBy(F.date_format("order_day", "yyyy-MM").alias("order_month"), "currency").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("total_amount").alias("local_total"),
        _usd_total(),
    )


def revenue_rollup_calendar(facts: DataFrame) -> DataFrame:
    """US-dollar revenue by year and month, with yearly subtotals and a grand total (ROLLUP)."""
    dated = _dated(facts).select(
        F.year("order_day").alias("order_year"), F.month("order_day").alias("order_month"), "usd_amount"
    )
    return dated.rollup("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("order_rows"), _usd_total()
    )


def revenue_cube_status_currency(facts: DataFrame) -> DataFrame:
    """Order rows and US-dollar revenue for every status and currency combination, with all subtotals (CUBE).

    ``all_status`` and ``all_currency`` tell subtotal rows from groups of NULL values.
    """
    return facts.cube("status", "currency").agg(
        (F.grouping("status") == 1).alias("all_status"),
        (F.grouping("currency") == 1).alias("all_currency"),
        F.count(F.lit(1)).alias("order_rows"),
        _usd_total(),
    ).select("status", "currency", "all_status", "all_currency", "order_rows", "usd_total")


def usd_conversion_reconciliation(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Local and US-dollar totals per currency, with the number of valid orders that fell back to rate 1.0."""
    rated = attach_exchange_rate(filter_invalid_orders(orders), rates, "rate_to_usd", fallback_flag="__fallback")
    rated = rated.withColumn("usd_amount", round_cents(F.col("total_amount") * F.col("rate_to_usd")))
    return rated.groupBy("currency").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum(F.col("__fallback").cast("long")).alias("fallback_rows"),
        F.sum("total_amount").alias("local_total"),
        _usd_total(),
    )


def status_variant_summary(orders: DataFrame) -> DataFrame:
    """Every raw status spelling with the merged status it belongs to, and its raw and valid order rows.

    The merged key is the one ``status_summary`` groups by: surrounding white
    space removed, upper-cased. A spelling is canonical when it equals its
    key; the others (``completed``, ``Completed ``) are the variants the merge
    absorbs. One grouped count, combined map-side.
    """
    status = F.col("status")
    key = F.upper(unicode_trim(status))
    return (
        orders.groupBy(key.alias("status_key"), status.alias("raw_status"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count(F.when(is_valid_amount("total_amount"), F.lit(1))).alias("valid_rows"),
        )
        .withColumn("canonical", F.col("raw_status").eqNullSafe(F.col("status_key")))
        .orderBy(
            F.col("status_key").asc_nulls_first(), F.col("raw_rows").desc(), F.col("raw_status").asc_nulls_first()
        )
    )


def fx_fallback_exposure_by_month(orders: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Per order month and recorded currency, valid orders valued at the fallback rate for want of a quote.

    Only currencies other than the base need a rate, so base-currency orders
    are left out; a missing currency counts as its own group. The rate match is
    the fact table's exact-day join, so the figures are the error carried into
    lifetime values: ``fallback_local_amount`` is the local amount that was
    counted as US dollars one to one. The orders are never shuffled before
    they are reduced to partial counts per month and currency.
    """
    foreign = filter_invalid_orders(orders).where(~F.col("currency").eqNullSafe(F.lit(base)))
    rated = attach_exchange_rate(foreign, rates, "__rate", fallback_flag="__fallback")
    fell_back = F.col("__fallback")
    month = F.date_format(order_day("order_date"), "yyyy-MM")
    return (
        rated.groupBy(month.alias("order_month"), "currency")
        .agg(
            F.count(F.lit(1)).alias("valid_rows"),
            F.count(F.when(fell_back, F.lit(1))).alias("fallback_rows"),
            F.round(F.coalesce(F.sum(F.when(fell_back, F.col("total_amount"))), F.lit(0.0)), 2).alias(
                "fallback_local_amount"
            ),
        )
        .withColumn("fallback_share", F.col("fallback_rows") / F.col("valid_rows"))
        .orderBy(F.col("order_month").asc_nulls_first(), F.col("currency").asc_nulls_first())
    )


def status_summary(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Raw rows, valid rows and US-dollar value per status, spelling variants merged.

    The status key is the status with surrounding white space removed and
    upper-cased; NULL is its own key.
    """
    key = F.upper(unicode_trim(F.col("status"))).alias("status_key")
    raw = orders.groupBy(key).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum(is_valid_amount("total_amount").cast("long")).alias("valid_rows"),
    )
    valued = facts.groupBy(F.upper(unicode_trim(F.col("status"))).alias("status_key")).agg(
        F.sum("usd_amount").alias("__usd")
    )
    joined = raw.join(valued, raw["status_key"].eqNullSafe(valued["status_key"]), "left")
    return joined.select(
        raw["status_key"],
        "raw_rows",
        "valid_rows",
        F.round(F.coalesce(F.col("__usd"), F.lit(0.0)), 2).alias("usd_total"),
    )


def top_customers_by_orders(facts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customer ids with the most fact rows and their share of all fact rows (a top-k report).

    Orphans count; NULL-customer rows count only in the denominator.
    """
    checkpoint_root(facts.sparkSession)
    counts = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"), F.sum("usd_amount").alias("__usd")
    ).checkpoint()
    all_rows = counts.agg(F.sum("order_rows")).first()[0] or 0
    top = counts.where(F.col("customer_id").isNotNull()).orderBy(
        F.col("order_rows").desc(), F.col("customer_id").asc()
    ).limit(k)
    w = Window.orderBy(F.col("order_rows").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "order_rows",
        (F.col("order_rows") / all_rows).alias("share"),
        F.round("__usd", 2).alias("usd_total"),
    )


def orphan_order_value(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Per order month, the valid order value that no cleaned customer owns.

    Facts are reduced to one row per customer and month before they meet the
    dimension's ids.
    """
    monthly = facts.groupBy(
        "customer_id", F.date_format(order_day("order_date"), "yyyy-MM").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("__rows"), F.sum("usd_amount").alias("__usd"))
    known = _customer_keys(dim).withColumn("__known", F.lit(True))
    tagged = monthly.join(known, "customer_id", "left")
    orphan = F.col("__known").isNull()
    return tagged.groupBy("order_month").agg(
        F.sum("__rows").cast("long").alias("fact_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("__rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.round(F.coalesce(F.sum(F.when(orphan, F.col("__usd"))), F.lit(0.0)), 2).alias("orphan_usd"),
    )


def orders_with_customer(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Every fact row with its cleaned customer's name, email and signup cohort (NULL when none).

    A row-level join, salted for hot customer ids.
    """
    people = dim.select("customer_id", "full_name", "email", cohort_of("signup_date").alias("customer_cohort"))
    joined = skew_safe_join(facts, people, "customer_id", "left")
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "currency",
        "total_amount",
        "usd_amount",
        "full_name",
        "email",
        "customer_cohort",
    )


# --- Cohorts and customer behaviour ---------------------------------------------


def _customer_months(facts: DataFrame) -> DataFrame:
    """Per customer and order month: fact rows and US-dollar sum."""
    dated = _dated(facts).where(F.col("customer_id").isNotNull())
    return dated.groupBy("customer_id", F.date_format("order_day", "yyyy-MM").alias("order_month")).agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("usd_amount").alias("__usd")
    )


def cohort_revenue_matrix(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Buyers, order rows and revenue per signup cohort and order month."""
    people = dim.select("customer_id", cohort_of("signup_date").alias("customer_cohort"))
    joined = _customer_months(facts).join(people, "customer_id", "inner")
    return joined.groupBy("customer_cohort", "order_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("__rows").cast("long").alias("order_rows"),
        F.round(F.sum("__usd"), 2).alias("usd_total"),
    )


def cohort_retention(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Share of each signup cohort with a valid order in each month counted from the signup month."""
    people = dim.where(F.col("signup_date").isNotNull()).select(
        "customer_id", cohort_of("signup_date").alias("customer_cohort")
    )
    sizes = people.groupBy("customer_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = _customer_months(facts).select("customer_id", "order_month")
    joined = months.join(people, "customer_id", "inner")

    def month_index(c: str) -> Column:
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    active = joined.groupBy(
        "customer_cohort",
        (month_index("order_month") - month_index("customer_cohort")).cast("int").alias("months_since_signup"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    return active.join(sizes, "customer_cohort").select(
        "customer_cohort",
        "months_since_signup",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def _customer_days(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Distinct (customer, order day) pairs of dimension customers, with rows and dollars per day."""
    dated = _dated(facts).where(F.col("customer_id").isNotNull())
    daily = dated.groupBy("customer_id", "order_day").agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("usd_amount").alias("__usd")
    )
    return daily.join(_customer_keys(dim), "customer_id", "left_semi")


def customer_rfm(dim: DataFrame, facts: DataFrame, reference_day: str = "2024-12-31") -> DataFrame:
    """Recency, frequency and monetary value of each cleaned customer's dated valid orders."""
    per_customer = _customer_days(dim, facts).groupBy("customer_id").agg(
        F.max("order_day").alias("__last"),
        F.sum("__rows").cast("long").alias("frequency"),
        F.round(F.sum("__usd"), 2).alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        F.date_format("__last", "yyyy-MM-dd").alias("last_order_day"),
        F.datediff(F.to_date(F.lit(reference_day)), F.col("__last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_order_intervals(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """First and last order day and the gaps between distinct order days of repeat customers.

    The gap window runs over distinct order days, at most one row per
    calendar day per customer, so even the busiest account stays small.
    """
    days = _customer_days(dim, facts).select("customer_id", "order_day")
    w = Window.partitionBy("customer_id").orderBy("order_day")
    gaps = days.withColumn("__gap", F.datediff("order_day", F.lag("order_day").over(w)))
    per_customer = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("distinct_order_days"),
        F.min("order_day").alias("__first"),
        F.max("order_day").alias("__last"),
        F.max("__gap").cast("int").alias("max_gap_days"),
    )
    repeat = per_customer.where(F.col("distinct_order_days") >= 2)
    return repeat.select(
        "customer_id",
        "distinct_order_days",
        F.date_format("__first", "yyyy-MM-dd").alias("first_order_day"),
        F.date_format("__last", "yyyy-MM-dd").alias("last_order_day"),
        (F.datediff("__last", "__first") / (F.col("distinct_order_days") - 1)).alias("mean_gap_days"),
        "max_gap_days",
    )


def repeat_purchase_rate(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Per signup cohort: customers, buyers, and buyers with at least two distinct orders."""
    per_customer = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        (F.min("order_id") != F.max("order_id")).alias("__repeat")
    )
    people = dim.select("customer_id", cohort_of("signup_date").alias("customer_cohort"))
    joined = people.join(per_customer, "customer_id", "left")
    buyers = F.sum(F.col("__repeat").isNotNull().cast("long"))
    repeaters = F.sum(F.coalesce(F.col("__repeat"), F.lit(False)).cast("long"))
    grouped = joined.groupBy("customer_cohort").agg(
        F.count(F.lit(1)).alias("customers"), buyers.alias("buyers"), repeaters.alias("repeat_buyers")
    )
    return grouped.withColumn(
        "repeat_rate",
        F.when(F.col("buyers") > 0, F.col("repeat_buyers") / F.col("buyers")),
    )


def signup_to_first_order(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Days from each customer's signup to their first dated valid order, with the signup cohort."""
    first = _dated(facts).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_day").alias("__first")
    )
    people = dim.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    joined = people.join(first, "customer_id", "inner")
    return joined.select(
        "customer_id",
        cohort_of("signup_date").alias("customer_cohort"),
        F.date_format("__first", "yyyy-MM-dd").alias("first_order_day"),
        F.datediff("__first", F.to_date("signup_date")).cast("int").alias("days_to_first_order"),
    )


def rolling_7day_buyers(facts: DataFrame, window_days: int = 7) -> DataFrame:
    """Distinct buyers per order day and over that day and the six days before it.

    A customer enters the trailing window of day D when they ordered on some
    day in ``[D - 6, D]``. Each distinct (customer, day) pair therefore counts
    for the days from ``max(day, previous_day + 7)`` to ``day + 6``, where
    ``previous_day`` is the customer's previous order day: earlier days are
    already covered by that previous pair. Finding it is a window over one
    customer's distinct order days, bounded by the calendar, not by order
    volume. The spread rows go straight into one grouped count that Spark
    combines map-side, so no exploded row is ever shuffled or deduplicated.
    """
    pairs = _dated(facts).where(F.col("customer_id").isNotNull()).select("customer_id", "order_day").distinct()
    by_customer = Window.partitionBy("customer_id").orderBy("order_day")
    with_previous = pairs.withColumn("__previous", F.lag("order_day").over(by_customer))
    covers = F.explode(F.sequence(F.col("order_day"), F.date_add("order_day", window_days - 1)))
    spread = with_previous.select("order_day", "__previous", covers.alias("__covers"))
    newly_counted = F.col("__previous").isNull() | (
        F.col("__covers") >= F.date_add("__previous", window_days)
    )
    own_day = F.col("__covers") == F.col("order_day")
    counts = (
        spread.where(newly_counted | own_day)
        .groupBy(F.col("__covers").alias("order_day"))
        .agg(
            F.count(F.when(own_day, F.lit(1))).alias("day_buyers"),
            F.count(F.when(newly_counted, F.lit(1))).alias("buyers_7d"),
        )
    )
    return counts.where(F.col("day_buyers") > 0).select(
        F.date_format("order_day", "yyyy-MM-dd").alias("order_day"), "day_buyers", "buyers_7d"
    )


def email_domain_summary(dim: DataFrame, placeholder: str = PLACEHOLDER_EMAIL) -> DataFrame:
    """Cleaned customers per email domain: text after the last '@', trimmed and lower-cased."""
    email = F.col("email")
    domain = F.when(
        F.instr(email, "@") > 0, F.lower(unicode_trim(F.substring_index(email, "@", -1)))
    )
    return (
        dim.where(email != F.lit(placeholder))
        .groupBy(domain.alias("domain"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def contact_completeness_by_cohort(dim: DataFrame, placeholder: str = PLACEHOLDER_EMAIL) -> DataFrame:
    """Per signup cohort: customers, placeholder emails, empty phones and complete records."""
    no_email = F.col("email") == F.lit(placeholder)
    no_phone = F.col("phone") == F.lit("")
    return dim.groupBy(cohort_of("signup_date").alias("customer_cohort")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(no_email.cast("long")).alias("placeholder_emails"),
        F.sum(no_phone.cast("long")).alias("empty_phones"),
        F.sum((~no_email & ~no_phone).cast("long")).alias("complete"),
    )


def late_arrival_summary(orders: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Per order month: raw order rows, rows that arrived more than ``threshold_days`` late, and the latest arrival."""
    dated = orders.withColumn("__day", order_day("order_date")).where(F.col("__day").isNotNull())
    late = days_late(F.col("__day"), "ingested_at")
    return dated.groupBy(F.date_format("__day", "yyyy-MM").alias("order_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((late > threshold_days).cast("long")).alias("late_rows"),
        F.max(late).alias("max_days_late"),
    )


def late_orders(orders: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Raw order rows that arrived more than ``threshold_days`` after their order day."""
    dated = orders.withColumn("__day", order_day("order_date")).where(F.col("__day").isNotNull())
    flagged = dated.withColumn("days_late", days_late(F.col("__day"), "ingested_at"))
    return flagged.where(F.col("days_late") > threshold_days).select(
        "order_id", "order_date", "ingested_at", "days_late"
    )


def late_order_value_impact(dim: DataFrame, facts: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Lifetime value that arrived more than ``threshold_days`` after its order day, per customer and cohort.

    A report built soon after the order days would miss that part. Facts are totalled per customer
    before the join; cohort rows sum their customers and have a NULL customer id.
    """
    day = order_day("order_date")
    late = day.isNotNull() & (days_late(day, "ingested_at") > threshold_days)
    totals = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("usd_amount").alias("usd"),
        F.sum(late.cast("long")).alias("late_rows"),
        F.sum(F.when(late, F.col("usd_amount"))).alias("late_usd"),
    )
    customers = dim.select("customer_id", cohort_of("signup_date").alias("customer_cohort")).join(
        totals, "customer_id", "left"
    )
    cohorts = customers.groupBy("customer_cohort").agg(*[F.sum(c).alias(c) for c in ("usd", "late_rows", "late_usd")])
    both = customers.withColumn("level", F.lit("customer")).unionByName(
        cohorts.withColumn("level", F.lit("cohort")).withColumn("customer_id", F.lit(None).cast("long"))
    )
    value = F.round(F.coalesce("usd", F.lit(0.0)), 2)
    late_value = F.round(F.coalesce("late_usd", F.lit(0.0)), 2)
    return both.select(
        "level",
        "customer_cohort",
        "customer_id",
        value.alias("lifetime_value_usd"),
        F.coalesce("late_rows", F.lit(0)).alias("late_orders"),
        late_value.alias("late_value_usd"),
        F.when(value == 0, 0.0).otherwise(late_value / value).alias("late_share"),
    )


def revenue_restatement_history(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue per order month as it stood at the end of every month in which records were extracted.

    Each order's record counts from the month it arrived in until the month before another one
    replaces it. Orders are first totalled by that stretch of months; only those totals, whose
    number the calendar bounds, are spread over the single months.
    """
    micros_a_day = 86_400 * 1_000_000
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(micros_a_day)).cast("int"))
    arrived = orders.withColumn("since", F.trunc(utc_day, "month"))
    months = arrived.select(F.col("since").alias("as_of")).distinct()
    last = months.agg(F.max("as_of")).first()[0]
    following = F.lead("since").over(Window.partitionBy("order_id").orderBy("ingested_at"))
    standing = arrived.withColumn("replaced", following).where("replaced IS NULL OR replaced > since")
    totals = (
        clean_orders(standing, rates)
        .groupBy("since", "replaced", F.date_format(order_day("order_date"), "yyyy-MM").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("usd_amount").alias("usd_amount"))
    )
    until = F.coalesce(F.add_months("replaced", -1), F.lit(last).cast("date"))
    spread = totals.select("*", F.explode(F.sequence("since", until, F.expr("INTERVAL 1 MONTH"))).alias("as_of"))
    return (
        spread.join(months, "as_of", "left_semi")
        .groupBy(F.date_format("as_of", "yyyy-MM").alias("as_of_month"), "order_month")
        .agg(F.sum("n").alias("order_rows"), _usd_total())
    )


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Per order day: fact rows and US-dollar total."""
    return _dated(facts).groupBy(F.date_format("order_day", "yyyy-MM-dd").alias("order_day")).agg(
        F.count(F.lit(1)).alias("order_rows"), _usd_total()
    )



# --- Reference SQL (DuckDB, over the raw tables) -------------------------------------------

_BASE_SQL = f"""WITH dim AS ({CLEAN_CUSTOMERS_SQL}),
facts AS ({CLEAN_ORDERS_SQL}),
dated AS (SELECT *, {order_day_sql("order_date")} AS order_day FROM facts)
"""

CLV_REPORT_SQL = (
    _BASE_SQL
    + """, spent AS (
  SELECT customer_id, count(*) AS n, sum(usd_amount) AS usd FROM facts GROUP BY ALL)
SELECT dim.customer_id, dim.full_name, ifnull(spent.n, 0) AS total_orders_placed,
       round(ifnull(spent.usd, 0.0), 2) AS lifetime_value_usd, dim.signup_date[1:7] AS customer_cohort
FROM dim LEFT JOIN spent USING (customer_id) ORDER BY 4 DESC, 1
"""
)

LATE_ORDER_VALUE_IMPACT_SQL = (
    _BASE_SQL
    + """, marked AS (
  SELECT customer_id, usd_amount, coalesce(date_diff('second', CAST(order_day AS TIMESTAMP),
         ingested_at AT TIME ZONE 'UTC') // 86400 > 30, false) AS late FROM dated),
customers AS (
  SELECT dim.customer_id, dim.signup_date[1:7] AS cohort, ifnull(sum(usd_amount), 0) AS usd,
         count(*) FILTER (WHERE late) AS n, ifnull(sum(usd_amount) FILTER (WHERE late), 0) AS late_usd
  FROM dim LEFT JOIN marked USING (customer_id) GROUP BY ALL),
levels AS (
  SELECT 'customer' AS level, * FROM customers
  UNION ALL SELECT 'cohort', NULL, cohort, sum(usd), sum(n), sum(late_usd) FROM customers GROUP BY cohort)
SELECT level, cohort AS customer_cohort, customer_id, round(usd, 2) AS lifetime_value_usd, n AS late_orders,
       round(late_usd, 2) AS late_value_usd,
       CASE WHEN round(usd, 2) = 0 THEN 0 ELSE round(late_usd, 2) / round(usd, 2) END AS late_share FROM levels
"""
)

REVENUE_RESTATEMENT_HISTORY_SQL = f"""
WITH records AS (
  SELECT DISTINCT *, strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS arrived FROM raw_orders),
seen AS (
  SELECT m.as_of_month, max_by(r, r.ingested_at) AS o
  FROM records r JOIN (SELECT DISTINCT arrived AS as_of_month FROM records) m ON r.arrived <= m.as_of_month
  GROUP BY m.as_of_month, r.order_id)
SELECT as_of_month, strftime({order_day_sql("o.order_date")}, '%Y-%m') AS order_month, count(*) AS order_rows,
       round(sum({round_cents_sql("o.total_amount * " + usable_rate_sql("q.rate_to_usd"))}), 2) AS usd_total
FROM seen LEFT JOIN exchange_rates q
  ON o.currency IS NOT DISTINCT FROM q.currency AND o.order_date IS NOT DISTINCT FROM q.date
WHERE {valid_amount_sql("o.total_amount")} GROUP BY 1, 2
"""

_CLV_CTE = f"WITH clv AS ({CLV_REPORT_SQL})\n"

CLV_DECILES_SQL = (
    _CLV_CTE
    + """
SELECT customer_id, lifetime_value_usd,
       CAST(ceil(10.0 * row_number() OVER (ORDER BY lifetime_value_usd DESC, customer_id) / count(*) OVER ()) AS INTEGER) AS decile
FROM clv
"""
)

TOP_CUSTOMERS_PER_COHORT_SQL = (
    _CLV_CTE
    + """
SELECT customer_cohort, rank, customer_id, lifetime_value_usd, total_orders_placed FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_cohort ORDER BY lifetime_value_usd DESC, customer_id) AS INTEGER) AS rank
  FROM clv WHERE customer_cohort IS NOT NULL) WHERE rank <= 3
"""
)

ORDERS_PER_CUSTOMER_HISTOGRAM_SQL = (
    _CLV_CTE + "SELECT total_orders_placed AS order_rows, count(*) AS customers FROM clv GROUP BY 1"
)

MONTHLY_REVENUE_BY_CURRENCY_SQL = (
    _BASE_SQL
    + """
SELECT strftime(order_day, '%Y-%m') AS order_month, currency, count(*) AS order_rows,
       sum(total_amount) AS local_total, round(sum(usd_amount), 2) AS usd_total
FROM dated WHERE order_day IS NOT NULL GROUP BY 1, 2
"""
)

REVENUE_ROLLUP_CALENDAR_SQL = (
    _BASE_SQL
    + """
SELECT CAST(year(order_day) AS INTEGER) AS order_year, CAST(month(order_day) AS INTEGER) AS order_month,
       count(*) AS order_rows, round(sum(usd_amount), 2) AS usd_total
FROM dated WHERE order_day IS NOT NULL GROUP BY ROLLUP (1, 2)
"""
)

REVENUE_CUBE_STATUS_CURRENCY_SQL = (
    _BASE_SQL
    + """
SELECT status, currency, grouping(status) = 1 AS all_status, grouping(currency) = 1 AS all_currency,
       count(*) AS order_rows, round(sum(usd_amount), 2) AS usd_total
FROM facts GROUP BY CUBE (status, currency)
"""
)

USD_CONVERSION_RECONCILIATION_SQL = f"""
SELECT o.currency, count(*) AS order_rows,
       sum(CASE WHEN r.rate_to_usd IS NULL OR isnan(r.rate_to_usd) THEN 1 ELSE 0 END) AS fallback_rows,
       sum(o.total_amount) AS local_total,
       round(sum({round_cents_sql("o.total_amount * " + usable_rate_sql("r.rate_to_usd"))}), 2) AS usd_total
FROM ({FILTER_INVALID_ORDERS_SQL}) o LEFT JOIN exchange_rates r
  ON o.currency IS NOT DISTINCT FROM r.currency AND o.order_date IS NOT DISTINCT FROM r.date
GROUP BY o.currency
"""

FX_FALLBACK_EXPOSURE_BY_MONTH_SQL = f"""
WITH rated AS (
  SELECT o.order_date, o.currency, o.total_amount, r.rate_to_usd IS NULL OR isnan(r.rate_to_usd) AS fell_back
  FROM ({FILTER_INVALID_ORDERS_SQL}) o LEFT JOIN exchange_rates r
    ON o.currency IS NOT DISTINCT FROM r.currency AND o.order_date IS NOT DISTINCT FROM r.date
  WHERE o.currency IS DISTINCT FROM 'USD')
SELECT strftime({order_day_sql("order_date")}, '%Y-%m') AS order_month, currency, count(*) AS valid_rows,
       count(*) FILTER (WHERE fell_back) AS fallback_rows,
       round(coalesce(sum(total_amount) FILTER (WHERE fell_back), 0.0), 2) AS fallback_local_amount,
       count(*) FILTER (WHERE fell_back) / count(*) AS fallback_share
FROM rated GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

_STATUS_KEY_SQL = "upper(regexp_replace(status, '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x85\\p{Z}]+|[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x85\\p{Z}]+$', '', 'g'))"

STATUS_VARIANT_SUMMARY_SQL = f"""
SELECT {_STATUS_KEY_SQL} AS status_key, status AS raw_status, count(*) AS raw_rows,
       count(*) FILTER (WHERE {valid_amount_sql("total_amount")}) AS valid_rows,
       status IS NOT DISTINCT FROM {_STATUS_KEY_SQL} AS canonical
FROM raw_orders GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 3 DESC, 2 NULLS FIRST
"""

STATUS_SUMMARY_SQL = (
    _BASE_SQL
    + f"""
, raw AS (SELECT {_STATUS_KEY_SQL} AS status_key, count(*) AS raw_rows,
                 sum(CASE WHEN {valid_amount_sql("total_amount")} THEN 1 ELSE 0 END) AS valid_rows
          FROM raw_orders GROUP BY 1),
valued AS (SELECT {_STATUS_KEY_SQL} AS status_key, sum(usd_amount) AS usd FROM facts GROUP BY 1)
SELECT r.status_key, r.raw_rows, r.valid_rows, round(coalesce(v.usd, 0), 2) AS usd_total
FROM raw r LEFT JOIN valued v ON r.status_key IS NOT DISTINCT FROM v.status_key
"""
)

TOP_CUSTOMERS_BY_ORDERS_SQL = (
    _BASE_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY order_rows DESC, customer_id) AS INTEGER) AS rank, customer_id, order_rows,
       order_rows / (SELECT count(*) FROM facts) AS share, round(usd, 2) AS usd_total
FROM (SELECT customer_id, count(*) AS order_rows, sum(usd_amount) AS usd FROM facts
      WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY order_rows DESC, customer_id LIMIT 20)
"""
)

ORPHAN_ORDER_VALUE_SQL = (
    _BASE_SQL
    + """
SELECT strftime(d.order_day, '%Y-%m') AS order_month, count(*) AS fact_rows,
       sum(CASE WHEN c.customer_id IS NULL THEN 1 ELSE 0 END) AS orphan_rows,
       round(coalesce(sum(CASE WHEN c.customer_id IS NULL THEN d.usd_amount END), 0), 2) AS orphan_usd
FROM dated d LEFT JOIN dim c ON c.customer_id = d.customer_id GROUP BY 1
"""
)

ORDERS_WITH_CUSTOMER_SQL = (
    _BASE_SQL
    + """
SELECT o.order_id, o.customer_id, o.order_date, o.currency, o.total_amount, o.usd_amount,
       c.full_name, c.email, substring(c.signup_date, 1, 7) AS customer_cohort
FROM facts o LEFT JOIN dim c ON c.customer_id = o.customer_id
"""
)

COHORT_REVENUE_MATRIX_SQL = (
    _BASE_SQL
    + """
SELECT substring(c.signup_date, 1, 7) AS customer_cohort, strftime(d.order_day, '%Y-%m') AS order_month,
       count(DISTINCT d.customer_id) AS buyers, count(*) AS order_rows, round(sum(d.usd_amount), 2) AS usd_total
FROM dated d JOIN dim c ON c.customer_id = d.customer_id WHERE d.order_day IS NOT NULL GROUP BY 1, 2
"""
)

COHORT_RETENTION_SQL = (
    _BASE_SQL
    + """
, people AS (SELECT customer_id, substring(signup_date, 1, 7) AS cohort FROM dim WHERE signup_date IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM people GROUP BY 1),
active AS (
  SELECT p.cohort, CAST((year(d.order_day) * 12 + month(d.order_day))
         - (CAST(substring(p.cohort, 1, 4) AS INTEGER) * 12 + CAST(substring(p.cohort, 6, 2) AS INTEGER)) AS INTEGER) AS m,
         count(DISTINCT d.customer_id) AS active_customers
  FROM dated d JOIN people p ON p.customer_id = d.customer_id WHERE d.order_day IS NOT NULL GROUP BY 1, 2)
SELECT a.cohort AS customer_cohort, a.m AS months_since_signup, s.cohort_size, a.active_customers,
       a.active_customers / s.cohort_size AS retention
FROM active a JOIN sizes s USING (cohort)
"""
)

CUSTOMER_RFM_SQL = (
    _BASE_SQL
    + """
SELECT d.customer_id, strftime(max(d.order_day), '%Y-%m-%d') AS last_order_day,
       CAST(date_diff('day', max(d.order_day), DATE '2024-12-31') AS INTEGER) AS recency_days,
       count(*) AS frequency, round(sum(d.usd_amount), 2) AS monetary
FROM dated d WHERE d.order_day IS NOT NULL AND d.customer_id IN (SELECT customer_id FROM dim) GROUP BY 1
"""
)

CUSTOMER_ORDER_INTERVALS_SQL = (
    _BASE_SQL
    + """
, days AS (SELECT DISTINCT customer_id, order_day FROM dated
           WHERE order_day IS NOT NULL AND customer_id IN (SELECT customer_id FROM dim)),
gaps AS (SELECT *, date_diff('day', lag(order_day) OVER (PARTITION BY customer_id ORDER BY order_day), order_day) AS gap FROM days)
SELECT customer_id, count(*) AS distinct_order_days, strftime(min(order_day), '%Y-%m-%d') AS first_order_day,
       strftime(max(order_day), '%Y-%m-%d') AS last_order_day,
       date_diff('day', min(order_day), max(order_day)) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY 1 HAVING count(*) >= 2
"""
)

REPEAT_PURCHASE_RATE_SQL = (
    _BASE_SQL
    + """
, per AS (SELECT customer_id, count(DISTINCT order_id) AS ids FROM facts GROUP BY 1)
SELECT substring(c.signup_date, 1, 7) AS customer_cohort, count(*) AS customers,
       count(p.customer_id) AS buyers, sum(CASE WHEN p.ids >= 2 THEN 1 ELSE 0 END) AS repeat_buyers,
       CASE WHEN count(p.customer_id) > 0 THEN sum(CASE WHEN p.ids >= 2 THEN 1 ELSE 0 END) / count(p.customer_id) END AS repeat_rate
FROM dim c LEFT JOIN per p ON p.customer_id = c.customer_id GROUP BY 1
"""
)

SIGNUP_TO_FIRST_ORDER_SQL = (
    _BASE_SQL
    + """
SELECT c.customer_id, substring(c.signup_date, 1, 7) AS customer_cohort,
       strftime(min(d.order_day), '%Y-%m-%d') AS first_order_day,
       CAST(date_diff('day', CAST(c.signup_date AS DATE), min(d.order_day)) AS INTEGER) AS days_to_first_order
FROM dim c JOIN dated d ON d.customer_id = c.customer_id
WHERE c.signup_date IS NOT NULL AND d.order_day IS NOT NULL GROUP BY c.customer_id, c.signup_date
"""
)

ROLLING_7DAY_BUYERS_SQL = (
    _BASE_SQL
    + """
, pairs AS (SELECT DISTINCT customer_id, order_day FROM dated WHERE order_day IS NOT NULL AND customer_id IS NOT NULL),
days AS (SELECT order_day, count(*) AS day_buyers FROM pairs GROUP BY 1)
SELECT strftime(d.order_day, '%Y-%m-%d') AS order_day, d.day_buyers,
       (SELECT count(DISTINCT p.customer_id) FROM pairs p
        WHERE p.order_day BETWEEN d.order_day - INTERVAL 6 DAY AND d.order_day) AS buyers_7d
FROM days d
"""
)

EMAIL_DOMAIN_SUMMARY_SQL = f"""
WITH dim AS ({CLEAN_CUSTOMERS_SQL})
SELECT CASE WHEN strpos(email, '@') > 0 THEN lower(regexp_replace(string_split(email, '@')[-1],
         '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x85\\p{{Z}}]+|[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x85\\p{{Z}}]+$', '', 'g')) END AS domain,
       count(*) AS customers
FROM dim WHERE email <> '{PLACEHOLDER_EMAIL}' GROUP BY 1
"""

CONTACT_COMPLETENESS_BY_COHORT_SQL = f"""
WITH dim AS ({CLEAN_CUSTOMERS_SQL})
SELECT substring(signup_date, 1, 7) AS customer_cohort, count(*) AS customers,
       sum(CASE WHEN email = '{PLACEHOLDER_EMAIL}' THEN 1 ELSE 0 END) AS placeholder_emails,
       sum(CASE WHEN phone = '' THEN 1 ELSE 0 END) AS empty_phones,
       sum(CASE WHEN email <> '{PLACEHOLDER_EMAIL}' AND phone <> '' THEN 1 ELSE 0 END) AS complete
FROM dim GROUP BY 1
"""

_DAYS_LATE_SQL = "CAST(floor((epoch_us(ingested_at) - epoch_us(CAST(d AS TIMESTAMP))) / 86400000000.0) AS INTEGER)"

LATE_ARRIVAL_SUMMARY_SQL = f"""
SELECT strftime(d, '%Y-%m') AS order_month, count(*) AS rows,
       sum(CASE WHEN {_DAYS_LATE_SQL} > 30 THEN 1 ELSE 0 END) AS late_rows, max({_DAYS_LATE_SQL}) AS max_days_late
FROM (SELECT *, {order_day_sql("order_date")} AS d FROM raw_orders) WHERE d IS NOT NULL GROUP BY 1
"""

LATE_ORDERS_SQL = f"""
SELECT order_id, order_date, ingested_at, {_DAYS_LATE_SQL} AS days_late
FROM (SELECT *, {order_day_sql("order_date")} AS d FROM raw_orders) WHERE d IS NOT NULL AND {_DAYS_LATE_SQL} > 30
"""

DAILY_REVENUE_SQL = (
    _BASE_SQL
    + """
SELECT strftime(order_day, '%Y-%m-%d') AS order_day, count(*) AS order_rows, round(sum(usd_amount), 2) AS usd_total
FROM dated WHERE order_day IS NOT NULL GROUP BY 1
"""
)
