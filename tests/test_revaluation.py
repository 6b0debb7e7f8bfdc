"""Late exchange rates: any batching, repeated batches and stopped runs give the same fact table."""

import os
import shutil
from datetime import datetime

import pytest

from ledgerwise.operators.orders import clean_orders
from ledgerwise.plans.revaluation import fx_backfill_revaluation, read_facts, revalue_facts, write_facts
from tests.test_small_tables import ORDERS, RATES

AT = datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def tables(spark):
    kinds = ["EUR", "GBP", "USD", "eur", " GBP", "US$", "", None]
    dates = ["2023-12-31", "2024-01-01", "2024-01-02", "2024/01/02", "2024-02-01", "2024-02-01 00:00:00", "soon", None]
    orders = [(k, 1, d, 10.0 + k, c, "X", AT) for k, (c, d) in enumerate((c, d) for c in kinds for d in dates)]
    orders += [orders[1], (900, 1, "2024-01-01", -1.0, "EUR", "X", AT)]
    rates = [("EUR", "2023-12-31", 1.1), ("EUR", "2024-01-01", 1.2), ("EUR", "2024-01-01", 1.3), ("GBP", "2024-02-01", 1.5)]
    rates += [(None, "2024-01-02", 2.0), ("eur", "2024-01-02", float("nan")), ("GBP", "soon", 3.0), ("SEK", "2024-01-01", 0.1)]
    return spark.createDataFrame(orders, ORDERS), spark.createDataFrame(rates, RATES)


def _rows(df):
    return sorted(map(str, df.collect()))


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_any_batching_ends_in_the_table_over_all_quotes(tables, tmp_path):
    orders, rates = tables
    reports = []
    for k, batches in enumerate([None, ["2024-01-02", "2024-02-01"], ["soon"]]):
        reports.append(_rows(fx_backfill_revaluation(orders, rates, f"{tmp_path}/{k}", batches=batches)))
        assert _rows(read_facts(orders, f"{tmp_path}/{k}")) == _rows(clean_orders(orders, rates))
    assert reports[0] == reports[1] == reports[2]
    # An order that two quotes apply to counts once, and its value once per quote; so does its copy.
    assert any("currency='EUR', order_date='2024-01-01', orders=2, usd_before=22.0, usd_after=55.0" in r for r in reports[0])


def test_only_touched_partitions_get_new_files(tables, tmp_path):
    orders, rates = tables
    path = f"{tmp_path}/facts"
    write_facts(orders, rates.where("date < '2024-01-01'"), path)
    before = _files(path)
    revalue_facts(orders, rates.where("date < '2024-02-01'"), rates.where("currency = 'EUR' and date = '2024-01-01'"), path)
    changed = {os.path.dirname(f) for f in before ^ _files(path)}
    assert {os.path.relpath(d, path) for d in changed} == {"rate_currency=EUR/rate_month=2024m01"}


def test_a_stopped_run_can_be_repeated(tables, tmp_path):
    orders, rates = tables
    path, late = f"{tmp_path}/facts", rates.where("date >= '2024-01-01'")
    write_facts(orders, rates.where("date < '2024-01-01'"), path)
    # Stopped after an old partition was taken away and before the new one was in place.
    shutil.rmtree(f"{path}/rate_currency=GBP/rate_month=2024m02")
    for _ in range(2):
        revalue_facts(orders, rates, late, path)
        assert _rows(read_facts(orders, path)) == _rows(clean_orders(orders, rates))


def test_no_late_quote_changes_nothing(tables, tmp_path):
    orders, rates = tables
    assert fx_backfill_revaluation(orders, rates.where("date < '2024-01-01'"), f"{tmp_path}/a").count() == 0
    assert fx_backfill_revaluation(orders.limit(0), rates, f"{tmp_path}/b").count() == 0
