"""Level breaks against every possible cut of short series, and on planted breaks."""

import math
import random
from datetime import date, timedelta
from statistics import median

import numpy as np
import pytest

from ledgerwise.plans.revenue_levels import cut_into_phases, revenue_level_breaks


def _cuts(n, shortest):
    yield [0]
    for first in range(shortest, n - shortest + 1):
        for rest in _cuts(n - first, shortest):
            yield [0, *[first + r for r in rest]]


@pytest.mark.parametrize("seed", range(12))
def test_cut_is_the_cheapest_of_all(seed):
    rng = random.Random(seed)
    n = rng.randint(6, 17)
    y = [float(rng.choice([0, 0, 1, 5, 5, rng.random()])) for _ in range(n)]
    fee = math.log(n) * sum(abs(a - b) for a, b in zip(y, y[1:], strict=False)) / (n - 1)

    def cost(cut):
        parts = [y[a:b] for a, b in zip(cut, [*cut[1:], n], strict=True)]
        return round(sum(fee + sum(abs(v - median(p)) for v in p) for p in parts), 7), len(cut), cut

    assert cut_into_phases(np.array(y), 3) == min(_cuts(n, 3), key=cost)


def test_planted_breaks_are_found_and_level_series_stay_whole(spark):
    rng = random.Random(1)
    rows = []
    for day in range(200):
        text = (date(2023, 1, 1) + timedelta(days=day)).isoformat()
        level = 100.0 if day < 80 else 400.0 if day < 140 else 150.0
        rows += [("AAA", text, level * rng.uniform(0.8, 1.25) / 2)] * 2
        rows += [(None, text, 50.0), ("BBB", text, 100 * rng.uniform(0.7, 1.4))]
    rows += [("AAA", None, 1e9), ("AAA", "2023-01-05", float("nan")), ("AAA", "2023-01-06", float("inf")), ("CCC", "2023-01-01", 3.0)]
    got = revenue_level_breaks(spark.createDataFrame(rows, "currency string, order_date string, usd_amount double")).collect()
    found = {}
    for r in sorted(got, key=lambda r: (str(r.currency), r.phase_start)):
        found.setdefault(r.currency, []).append((r.phase_start, r.phase_end, r.order_days))
    last = "2023-07-19"
    assert found["AAA"] == [("2023-01-01", "2023-03-21", 80), ("2023-03-22", "2023-05-20", 60), ("2023-05-21", last, 60)]
    assert found[None] == [("2023-01-01", last, 200)] == found["BBB"]
    assert found["CCC"] == [("2023-01-01", "2023-01-01", 1)]
    assert {r.median_daily_usd for r in got if r.currency is None} == {50.0}
