"""One customer per person, data retention and demand: laws over whole tables, and small made-up cases."""

import os
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerwise import runs
from ledgerwise.plans.demand import product_demand_forecast
from ledgerwise.plans.people import refresh_person_model
from ledgerwise.sources.sinks import Destination
from tests.test_small_tables import CUSTOMERS

AT = datetime(2024, 1, 1)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_merging_people_loses_no_order_and_no_id(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    people = runs.person_model_refresh(spark, source).toPandas()
    clv = runs.clv_report(spark, source).toPandas()
    ids = runs.customer_identity_resolution(spark, source).toPandas()
    assert people.merged_ids.sum() == len(ids) and set(people.customer_id) == set(ids.cluster_id)
    assert people.total_orders_placed.sum() == clv.total_orders_placed.sum()
    assert people.lifetime_value_usd.sum() == pytest.approx(clv.lifetime_value_usd.sum())


def test_one_whole_record_speaks_for_a_person(spark, tmp_path):
    rows = [
        (5, "Early", "a@x", "1-2", "2020-01-01", AT),
        (3, "Late", "A@x ", "+3", "2021-05-05", AT),
        (4, "Late too", "b@x", "4", "2021-05-05", AT),
        (9, "Alone", None, None, "2019-01-01", AT),
    ]
    clusters = spark.createDataFrame([(5, 3), (3, 3), (4, 3), (9, 9)], "customer_id long, cluster_id long")
    facts = spark.createDataFrame([(1, 5, 2.0), (2, 3, 3.0), (3, 777, 4.0), (4, None, 5.0)], "order_id long, customer_id long, usd_amount double")
    places = {n: Destination(path=f"{tmp_path}/{n}") for n in ("customer_map", "dim_people", "fct_people_orders")}
    for _ in range(2):  # the second run replaces the first
        got = refresh_person_model(spark.createDataFrame(rows, CUSTOMERS), clusters, facts, places).collect()
        assert {tuple(r)[:5] for r in got} == {(3, 3, "Late", 2, 5.0), (9, 1, "Alone", 0, 0.0)}
    owners = spark.read.parquet(f"{tmp_path}/fct_people_orders").collect()
    assert {r.order_id: r.customer_id for r in owners} == {1: 3, 2: 3, 3: 777, 4: None}


def test_no_file_keeps_expired_personal_data(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    first = runs.customer_data_retention(spark, source, str(tmp_path)).toPandas()
    again = runs.customer_data_retention(spark, source, str(tmp_path)).toPandas()
    pd.testing.assert_frame_equal(*(df.sort_values("customer_id", ignore_index=True) for df in (first, again)))
    gone = set(first[first.expired].customer_id)
    assert gone and len(gone) < len(first)
    for name in ("dim_customers", "customer_history"):
        files = [os.path.join(d, f) for d, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet") and name in d]
        assert files
        for file in files:
            rows = pq.read_table(file).to_pandas()
            rows = rows[rows.customer_id.isin(gone)]
            assert rows.full_name.isna().all() and set(rows.email) <= {"unknown@domain.com"} and set(rows.phone) <= {""}
    later = runs.customer_data_retention(spark, source, f"{tmp_path}/later", "2024-01-01 00:00:00")
    assert gone <= {r.customer_id for r in later.where("expired").collect()}


def test_forecast_beats_the_same_month_of_last_year(spark, data_root):
    lines = runs.order_line_revenue(spark, f"{data_root}/sf0.01")
    sold = lines.where("product_id is not null").select("product_id", F.substring("order_date", 1, 7).alias("month"), "quantity")
    true = sold.withColumn("month", F.translate("month", "/", "-")).groupBy("product_id", "month").sum("quantity").toPandas()
    true = true.set_index(["product_id", "month"])["sum(quantity)"]
    got = runs.product_demand_forecast(spark, f"{data_root}/sf0.01").toPandas()
    assert len(got) == 12 * got.product_id.nunique() and (got.predicted_quantity >= 0).all()
    actual = true.reindex(pd.MultiIndex.from_frame(got[["product_id", "month"]]), fill_value=0).to_numpy()
    last = got.assign(month=got.month.str.replace("2024", "2023"))
    naive = true.reindex(pd.MultiIndex.from_frame(last[["product_id", "month"]]), fill_value=0).to_numpy()
    assert abs(got.predicted_quantity - actual).mean() < 0.9 * abs(naive - actual).mean()


def test_forecast_with_little_history(spark):
    schema = "product_id long, order_date string, quantity long"
    rows = [(1, "2023-12-05", 4), (1, "2024-01-01", 99), (2, "2024-03-01", 5), (3, "2015-01-01", 7), (None, "2023-01-01", 1), (4, None, 1)]
    got = product_demand_forecast(spark.createDataFrame(rows, schema)).collect()
    assert {r.product_id for r in got} == {1, 3} and len(got) == 24
    assert {r.predicted_quantity for r in got if r.product_id == 3} == {0.0}
    assert product_demand_forecast(spark.createDataFrame([], schema)).count() == 0
