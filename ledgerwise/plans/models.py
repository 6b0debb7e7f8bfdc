"""Behavioural models on Spark ML: segments, spend forecast, churn and order anomalies.

Features are built per customer with grouped aggregations over the dated fact
rows, joined to the cleaned dimension, and fed to Spark ML estimators that
train on the cluster. Learners read their input several times, so it is stored
first instead of being worked out from the orders each time. Forecast and churn
learn from an earlier time split and score a later one, so no label leaks into
the features it is scored on.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions import order_day
from ledgerwise.operators.joins import bounded_broadcast, skew_safe_join
from ledgerwise.plans.reports import customer_rfm
from ledgerwise.session import checkpoint_root

_FEATURES = "features"


def _shift_months(day: str, months: int) -> str:
    """'YYYY-MM-DD' moved by whole months; the day of the month must exist in the target month."""
    start = datetime.date.fromisoformat(day)
    index = start.year * 12 + start.month - 1 + months
    return start.replace(year=index // 12, month=index % 12 + 1).isoformat()


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` worked out once and kept in the session's checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def _dated_facts(facts: DataFrame) -> DataFrame:
    """Fact rows with a customer id and an order day, as (customer_id, day, usd)."""
    return facts.select(
        "customer_id", order_day("order_date").alias("day"), F.col("usd_amount").alias("usd")
    ).where(F.col("day").isNotNull() & F.col("customer_id").isNotNull())


def _history_features(dim: DataFrame, dated: DataFrame, cutoff: str) -> DataFrame:
    """Per customer of ``dim`` with a row before ``cutoff``: counts, sums and recency of rows before it.

    Orders are totalled before they meet the customers, so no order row is shuffled for that join.
    """
    end = F.to_date(F.lit(cutoff))
    before = dated.where(F.col("day") < end)
    days_ago = F.datediff(end, F.col("day"))

    def within(days: int, value: Column) -> Column:
        return F.sum(F.when(days_ago <= days, value).otherwise(F.lit(0)))

    totals = before.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("f_rows"),
        F.sum("usd").alias("f_usd"),
        within(91, F.lit(1)).cast("double").alias("f_rows_3m"),
        within(182, F.lit(1)).cast("double").alias("f_rows_6m"),
        within(365, F.lit(1)).cast("double").alias("f_rows_12m"),
        within(91, F.col("usd")).alias("f_usd_3m"),
        within(182, F.col("usd")).alias("f_usd_6m"),
        within(365, F.col("usd")).alias("f_usd_12m"),
        F.min(days_ago).cast("double").alias("f_recency"),
        F.max(days_ago).cast("double").alias("f_tenure"),
        F.countDistinct(F.date_format("day", "yyyy-MM")).cast("double").alias("f_active_months"),
    )
    return totals.join(dim.select("customer_id"), "customer_id", "left_semi")


_HISTORY_COLUMNS = [
    "f_rows",
    "f_usd",
    "f_rows_3m",
    "f_rows_6m",
    "f_rows_12m",
    "f_usd_3m",
    "f_usd_6m",
    "f_usd_12m",
    "f_recency",
    "f_tenure",
    "f_active_months",
]


def _spend_between(dated: DataFrame, start: str, end: str, name: str) -> DataFrame:
    window = (F.col("day") >= F.to_date(F.lit(start))) & (F.col("day") < F.to_date(F.lit(end)))
    return dated.where(window).groupBy("customer_id").agg(
        F.sum("usd").alias(name), F.count(F.lit(1)).alias(f"{name}_rows")
    )


def customer_segments_kmeans(dim: DataFrame, facts: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster customers with valid orders into ``k`` segments by recency, frequency and monetary value.

    Frequency and monetary value are log-scaled and all three standardised
    before k-means, so the largest accounts do not decide every centre.
    """
    rfm = customer_rfm(dim, facts)
    prepared = rfm.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.col("recency_days").cast("double").alias("__r"),
        F.log1p(F.col("frequency").cast("double")).alias("__f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("__m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["__r", "__f", "__m"], outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol=_FEATURES, withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol=_FEATURES, predictionCol="segment"),
        ]
    )
    prepared = _stored(prepared)
    model = pipeline.fit(prepared)
    return model.transform(prepared).select(
        "customer_id",
        F.col("segment").cast("int").alias("segment"),
        "recency_days",
        "frequency",
        "monetary",
    )


def clv_forecast(
    dim: DataFrame,
    facts: DataFrame,
    cutoff: str = "2024-01-01",
    horizon_start: str | None = None,
    seed: int = 5,
) -> DataFrame:
    """Predict each customer's US-dollar spend in the year from ``cutoff``.

    A gradient-boosted regressor learns on the year before: features from
    rows before ``cutoff`` minus one year, target the spend in the following
    year. Spend is heavy-tailed (a few orders are thousands of times the
    typical one), so the model fits ``log1p`` of the spend and the forecast
    is mapped back with ``expm1``: the trees then aim at a typical customer's
    spend instead of chasing the mean of the rare giant orders, which is what
    keeps the absolute error low. Scores features from rows before ``cutoff``.
    Predictions are clamped at zero.
    """
    dated = _dated_facts(facts)
    train_cutoff = horizon_start or _shift_months(cutoff, -12)
    train_x = _history_features(dim, dated, train_cutoff)
    train_y = _spend_between(dated, train_cutoff, cutoff, "label")
    train = (
        train_x.join(train_y, "customer_id", "left")
        .fillna(0.0, subset=["label"])
        .withColumn("__log_label", F.log1p(F.greatest(F.col("label"), F.lit(0.0))))
    )
    assembler = VectorAssembler(inputCols=_HISTORY_COLUMNS, outputCol=_FEATURES)
    gbt = GBTRegressor(featuresCol=_FEATURES, labelCol="__log_label", maxIter=40, maxDepth=4, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(_stored(train))
    scoring = _history_features(dim, dated, cutoff)
    scored = model.transform(scoring)
    forecast = F.greatest(F.expm1(F.col("prediction")), F.lit(0.0))
    return scored.select("customer_id", forecast.alias("predicted_usd_2024"))


def churn_prediction(
    dim: DataFrame,
    facts: DataFrame,
    cutoff: str = "2024-07-01",
    months: int = 6,
    seed: int = 3,
) -> DataFrame:
    """Probability that each active customer places no valid order in the ``months`` from ``cutoff``.

    Trains a gradient-boosted classifier on the same construction ``months``
    earlier (features before the earlier cutoff, label: no row between the
    two cutoffs) and scores features before ``cutoff``.
    """
    dated = _dated_facts(facts)
    train_cutoff = _shift_months(cutoff, -months)
    train_x = _history_features(dim, dated, train_cutoff)
    later = _spend_between(dated, train_cutoff, cutoff, "__later")
    train = train_x.join(later, "customer_id", "left").withColumn(
        "label", F.col("__later_rows").isNull().cast("double")
    )
    assembler = VectorAssembler(inputCols=_HISTORY_COLUMNS, outputCol=_FEATURES)
    gbt = GBTClassifier(featuresCol=_FEATURES, labelCol="label", maxIter=30, maxDepth=4, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(_stored(train))
    scored = model.transform(_history_features(dim, dated, cutoff))
    return scored.select(
        "customer_id", vector_to_array("probability")[1].alias("churn_probability")
    )


def order_anomaly_scores(facts: DataFrame) -> DataFrame:
    """Score every fact row for how unusual its value and timing are.

    Three standardised components, each a z-score on log dollars or days: against the customer's own orders (``customer_z``), against its
    currency (``currency_z``), and the arrival delay against all orders
    (``delay_z``). ``anomaly_score`` is the largest absolute component.
    Per-customer and per-currency statistics are grouped aggregates joined
    back to the rows, salted for hot customers.
    """
    base = facts.select(
        "order_id",
        "customer_id",
        "currency",
        "order_date",
        "ingested_at",
        "usd_amount",
        F.log1p(F.greatest(F.col("usd_amount"), F.lit(0.0))).alias("__lv"),
        F.datediff(F.to_date("ingested_at"), order_day("order_date")).cast("double").alias("__delay"),
    )

    def moments(prefix: str, value: str) -> list[Column]:
        return [
            F.avg(value).alias(f"{prefix}_mean"),
            F.stddev_samp(value).alias(f"{prefix}_sd"),
            F.count(value).alias(f"{prefix}_n"),
        ]

    per_customer = base.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*moments("__c", "__lv"))
    # Per-currency moments of log dollars, plus per-currency sums of the delay
    # from which the global delay moments follow without another pass.
    per_currency = bounded_broadcast(
        base.groupBy(F.coalesce(F.col("currency"), F.lit("\u0000")).alias("__cur")).agg(
            *moments("__k", "__lv"),
            F.sum("__delay").alias("__d_sum"),
            F.sum(F.col("__delay") * F.col("__delay")).alias("__d_sumsq"),
            F.count("__delay").alias("__d_count"),
        ),
        materialize=True,
    )
    d_sum, d_sumsq, d_n = per_currency.agg(
        F.sum("__d_sum"), F.sum("__d_sumsq"), F.sum("__d_count")
    ).first()
    d_n = int(d_n or 0)
    d_mean = d_sum / d_n if d_n else None
    d_sd = ((d_sumsq - d_sum * d_sum / d_n) / (d_n - 1)) ** 0.5 if d_n > 1 else None
    rows = skew_safe_join(base, per_customer, "customer_id", "left")
    rows = rows.withColumn("__cur", F.coalesce(F.col("currency"), F.lit("\u0000")))
    rows = rows.join(per_currency.drop("__d_sum", "__d_sumsq", "__d_count"), "__cur", "left")
    rows = rows.select(
        "*",
        F.lit(d_mean).cast("double").alias("__d_mean"),
        F.lit(d_sd).cast("double").alias("__d_sd"),
        F.lit(d_n).cast("long").alias("__d_n"),
    )

    def z(value: str, prefix: str, min_n: int) -> Column:
        sd = F.col(f"{prefix}_sd")
        usable = (F.col(f"{prefix}_n") >= min_n) & (sd > 0)
        return F.when(usable, (F.col(value) - F.col(f"{prefix}_mean")) / sd).otherwise(F.lit(0.0))

    scored = rows.select(
        "order_id",
        "customer_id",
        "currency",
        "usd_amount",
        z("__lv", "__c", 3).alias("customer_z"),
        z("__lv", "__k", 3).alias("currency_z"),
        F.coalesce(z("__delay", "__d", 3), F.lit(0.0)).alias("delay_z"),
    )
    return scored.withColumn(
        "anomaly_score",
        F.greatest(F.abs("customer_z"), F.abs("currency_z"), F.abs("delay_z")),
    )
