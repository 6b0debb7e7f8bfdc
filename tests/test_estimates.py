"""Sketches and samples against exact answers computed by DuckDB and pandas."""

import math

import pandas as pd
import pytest

from ledgerwise import runs
from ledgerwise.operators.orders import CLEAN_ORDERS_SQL
from tests.compare import norm_value, duckdb_result

FOLDERS = ["odd", "sf0.01"]


def _frame(result) -> pd.DataFrame:
    return pd.DataFrame(result.rows, columns=result.columns)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def facts(folder) -> pd.DataFrame:
    return _frame(duckdb_result(folder, CLEAN_ORDERS_SQL))


def _exact_quantile(values: list[float], q: float) -> float:
    """Smallest value with at least q*n values at or below it."""
    ordered = sorted(values)
    k = max(1, math.ceil(q * len(ordered) - 1e-9))
    return ordered[min(k, len(ordered)) - 1]


def test_usd_quantiles_within_rank_error(spark, folder, facts):
    rows = runs.approx_usd_quantiles_by_currency(spark, folder).collect()
    groups = {k: list(g["usd_amount"]) for k, g in facts.groupby("currency", dropna=False)}
    groups = {(None if isinstance(k, float) and math.isnan(k) else k): v for k, v in groups.items()}
    assert {r.currency for r in rows} == set(groups)
    for r in rows:
        values = groups[r.currency]
        assert r.order_rows == len(values)
        assert r.p50 <= r.p90 <= r.p99
        present = set(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = _exact_quantile(values, max(0.0, q - 0.01))
            hi = _exact_quantile(values, min(1.0, q + 0.01))
            assert got in present and lo <= got <= hi, (r.currency, q, got, lo, hi)


def test_heavy_hitters_cover_every_large_account(spark, folder, facts):
    keyed = facts[facts["customer_id"].notna()]
    n = len(keyed)
    exact = keyed.groupby("customer_id").size()
    got = {r.customer_id: r.approx_rows for r in runs.heavy_hitter_customers(spark, folder).collect()}
    for cid, count in exact.items():
        if count >= 0.01 * n:
            assert cid in got
        if count < 0.005 * n:
            assert cid not in got
    for cid, approx in got.items():
        assert abs(approx - exact[cid]) <= 0.001 * n


def _key(row) -> tuple:
    return tuple(norm_value(None if v is pd.NaT or (isinstance(v, float) and math.isnan(v)) else v) for v in row)


def test_stratified_sample_is_proportional_and_reproducible(spark, folder, facts):
    f = 0.01
    first = runs.stratified_order_sample(spark, folder)
    assert first.columns == list(facts.columns)
    rows = [tuple(r) for r in first.collect()]
    again = [tuple(r) for r in runs.stratified_order_sample(spark, folder).collect()]
    assert sorted(map(_key, rows)) == sorted(map(_key, again))
    available = pd.Series([_key(r) for r in facts.itertuples(index=False)]).value_counts()
    drawn = pd.Series([_key(r) for r in rows]).value_counts()
    for key, times in drawn.items():
        assert times <= available.get(key, 0)
    currency_at = list(facts.columns).index("currency")
    per_stratum = pd.Series([_key(r)[currency_at] for r in facts.itertuples(index=False)]).value_counts()
    sampled = pd.Series([_key(r)[currency_at] for r in rows]).value_counts()
    for stratum, n in per_stratum.items():
        k = sampled.get(stratum, 0)
        assert abs(k - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1, (stratum, k, n)
        if n * f >= 1:
            assert k >= 1
