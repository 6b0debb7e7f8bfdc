"""Model outputs: shape, ranges, and quality against baselines computed from the cleaned tables."""

import datetime
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerwise import runs
from ledgerwise.operators.customers import CLEAN_CUSTOMERS_SQL
from ledgerwise.operators.orders import CLEAN_ORDERS_SQL
from ledgerwise.plans.models import churn_prediction, clv_forecast, customer_segments_kmeans, order_anomaly_scores
from tests.compare import duckdb_result

_DAY = re.compile(r"^\d{4}[-/]\d{2}[-/]\d{2}$")


def _day(text):
    if text is None:
        return None
    head = text[:10]
    if not _DAY.match(head) or head[4] != head[7]:
        return None
    try:
        return datetime.date.fromisoformat(head.replace("/", "-"))
    except ValueError:
        return None


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def dated(source) -> pd.DataFrame:
    """Dated fact rows of cleaned customers: customer_id, day, usd."""
    facts = duckdb_result(source, CLEAN_ORDERS_SQL)
    frame = pd.DataFrame(facts.rows, columns=facts.columns)
    ids = {r[0] for r in duckdb_result(source, f"SELECT customer_id FROM ({CLEAN_CUSTOMERS_SQL})").rows}
    frame["day"] = frame["order_date"].map(_day)
    frame = frame[frame["day"].notna() & frame["customer_id"].isin(ids)]
    return frame.assign(customer_id=frame["customer_id"].astype("int64"))[["customer_id", "day", "usd_amount"]]


def _auc(scores: np.ndarray, labels: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_clv_forecast_beats_last_year(spark, source, dated):
    got = runs.clv_forecast(spark, source).toPandas()
    before = dated[dated["day"] < datetime.date(2024, 1, 1)]
    assert set(got["customer_id"]) == set(before["customer_id"])
    assert got["customer_id"].is_unique
    assert got["predicted_usd_2024"].notna().all() and (got["predicted_usd_2024"] >= 0).all()
    in_year = lambda y: dated[(dated["day"] >= datetime.date(y, 1, 1)) & (dated["day"] < datetime.date(y + 1, 1, 1))]
    label = in_year(2024).groupby("customer_id")["usd_amount"].sum()
    last = in_year(2023).groupby("customer_id")["usd_amount"].sum()
    frame = got.set_index("customer_id")
    y = label.reindex(frame.index, fill_value=0.0)
    baseline = last.reindex(frame.index, fill_value=0.0)
    assert (frame["predicted_usd_2024"] - y).abs().mean() < (baseline - y).abs().mean()


def test_churn_scores_rank_churners(spark, source, dated):
    got = runs.churn_prediction(spark, source).toPandas()
    cutoff = datetime.date(2024, 7, 1)
    active = set(dated[dated["day"] < cutoff]["customer_id"])
    assert set(got["customer_id"]) == active and got["customer_id"].is_unique
    assert got["churn_probability"].between(0, 1).all()
    stayed = set(dated[dated["day"] >= cutoff]["customer_id"])
    churned = ~got["customer_id"].isin(stayed).to_numpy()
    assert 0 < churned.sum() < len(churned)
    assert _auc(got["churn_probability"].to_numpy(), churned) >= 0.6


def test_segments_cover_buyers(spark, source):
    got = runs.customer_segments_kmeans(spark, source)
    rfm = runs.customer_rfm(spark, source)
    assert got.count() == rfm.count()
    assert got.select("customer_id").distinct().count() == got.count()
    segments = {r.segment for r in got.select("segment").distinct().collect()}
    assert segments <= set(range(4)) and len(segments) > 1


def test_anomaly_scores_every_fact_row(spark, source):
    got = runs.order_anomaly_scores(spark, source)
    assert got.count() == runs.clean_orders(spark, source).count()
    assert got.where(F.col("anomaly_score").isNull() | (F.col("anomaly_score") < 0)).count() == 0


def test_anomaly_score_flags_an_outsized_order(spark):
    # Made-up facts: customer 1 orders about 20 dollars a day; order 99 is 5,000 dollars.
    rows = [(i, 1, f"2024-01-{i:02d}", 2000.0 + i, "USD", "COMPLETED", datetime.datetime(2024, 1, i, 12), 20.0 + i % 3)
            for i in range(1, 29)]
    rows.append((99, 1, "2024-01-29", 500000.0, "USD", "COMPLETED", datetime.datetime(2024, 1, 29, 12), 5000.0))
    facts = spark.createDataFrame(
        rows,
        "order_id bigint, customer_id bigint, order_date string, total_amount double, currency string, "
        "status string, ingested_at timestamp, usd_amount double",
    )
    scored = order_anomaly_scores(facts).orderBy(F.col("anomaly_score").desc()).first()
    assert scored.order_id == 99


def test_segments_do_not_work_out_their_features_again(spark, data_root):
    found = customer_segments_kmeans(*runs._dim_and_facts(spark, f"{data_root}/sf0.001"))
    assert "parquet" not in found._jdf.queryExecution().executedPlan().toString().lower()


@pytest.mark.parametrize("model", [clv_forecast, churn_prediction])
def test_learning_reads_the_orders_once_for_features_and_once_for_labels(spark, data_root, model):
    dim, facts = runs._dim_and_facts(spark, f"{data_root}/sf0.001")
    rows, read = facts.count(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    model(dim, facts.mapInArrow(counted, facts.schema))
    assert 0 < read.value <= 2 * rows
