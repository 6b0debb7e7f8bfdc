"""Days on which a currency's daily revenue moved to a lasting new level.

Spark adds orders up to one figure per currency and day. What is left per currency is bounded by the
calendar, and one task per currency cuts it into phases: the cut with the lowest total cost over all
possible ones, found by dynamic programming over the days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions import order_day

SCHEMA = "currency string, phase_start string, phase_end string, order_days long, median_daily_usd double"


class _Spread:
    """Sum of absolute distances from the median for any stretch of a series.

    ``count[t, r]`` and ``total[t, r]`` hold how many of the first t values are among the r + 1 smallest
    of the series, and their sum. The median of a stretch is found by bisection, for many at once.
    """

    def __init__(self, y: np.ndarray):
        n = len(y)
        order = np.argsort(y, kind="stable")
        self.sorted = y[order]
        self.count = np.zeros((n + 1, n), dtype=np.int32)
        self.total = np.zeros((n + 1, n))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.arange(n)
        self.count[np.arange(1, n + 1), rank] = 1
        self.total[np.arange(1, n + 1), rank] = y
        for table in (self.count, self.total):
            np.cumsum(table, axis=0, out=table)
            np.cumsum(table, axis=1, out=table)

    def from_start(self, start: int, ends: np.ndarray) -> np.ndarray:
        """Spread of the stretches from ``start`` up to each of ``ends``."""
        half = (ends - start + 1) // 2
        low, high = np.zeros(len(ends), dtype=np.int64), np.full(len(ends), len(self.sorted) - 1)
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.count[ends, middle] - self.count[start, middle] >= half
            low, high = np.where(enough, low, middle + 1), np.where(enough, middle, high)
        below = self.total[ends, low] - self.total[start, low]
        above = self.total[ends, -1] - self.total[start, -1] - below
        return above - below + self.sorted[low] * (2 * half - (ends - start))


def cut_into_phases(y: np.ndarray, shortest: int = 14) -> list[int]:
    """First index of each phase in the cheapest cut of ``y`` into phases of at least ``shortest`` values.

    A phase costs the sum of its distances from its median, plus ln(n) times the mean step between
    neighbouring values of the whole series. Of equally cheap cuts, the one with the fewest phases wins,
    then the one with the earliest breaks.
    """
    n = len(y)
    if n < 2 * shortest:
        return [0] if n else []
    spread, fee = _Spread(y), np.log(n) * np.abs(np.diff(y)).mean()
    rounding = 1e-9 * max(1.0, np.abs(y).sum())
    cost, phases, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64), np.full(n + 1, n)
    cost[n] = 0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        total = spread.from_start(start, ends) + fee + cost[ends]
        cheapest = np.flatnonzero(total <= total.min() + rounding)
        best = cheapest[np.argmin(phases[ends[cheapest]])]  # the first, thus earliest, of the fewest phases
        cost[start], phases[start], following[start] = total[best], phases[ends[best]] + 1, ends[best]
    found, at = [], 0
    while at < n:
        found.append(at)
        at = int(following[at])
    return found


def revenue_level_breaks(facts: DataFrame, shortest: int = 14) -> DataFrame:
    """Phases of level daily revenue per currency as recorded, with the median day of each.

    Days without orders are skipped. Orders without an order day or a finite value don't count.
    """

    def phases(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        usd = days["usd"].to_numpy()
        starts = cut_into_phases(np.log1p(usd), shortest)
        parts = list(zip(starts, [*starts[1:], len(days)], strict=True))
        text = days["day"].to_numpy()
        return pd.DataFrame(
            {
                "currency": [days["currency"].iloc[0]] * len(parts),
                "phase_start": [text[a] for a, _ in parts],
                "phase_end": [text[b - 1] for _, b in parts],
                "order_days": [b - a for a, b in parts],
                "median_daily_usd": [float(np.median(usd[a:b])) for a, b in parts],
            }
        )

    usd = F.col("usd_amount")
    dated = facts.select("currency", F.date_format(order_day("order_date"), "yyyy-MM-dd").alias("day"), usd)
    dated = dated.where(F.col("day").isNotNull() & ~F.isnan(usd) & (F.abs(usd) < float("inf")))
    daily = dated.groupBy("currency", "day").agg(F.sum("usd_amount").alias("usd"))
    return daily.groupBy("currency").applyInPandas(phases, SCHEMA)
