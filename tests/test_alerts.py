"""Burst alerts: single moments against a direct count, and a stream that is stopped on the way."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from ledgerwise.sources.schemas import RAW_ORDERS_SCHEMA
from ledgerwise.streaming import alerts
from ledgerwise.streaming.alerts import ALERT_LOG, ORDER_BURST_ALERTS_SQL, BurstWatch, burst_alerts, start_order_burst_alerts
from tests.compare import assert_same_rows, duckdb_result

START = datetime(2024, 1, 1)


def _direct(rows, window, threshold):
    """Alerts from the number of different active orders at every moment."""
    def count(at):
        return len({order for t, order in rows if t <= at < t + window})

    found, started = {}, None
    for at in range(max(t for t, _ in rows) + window + 2):
        on = count(at) >= threshold
        if on and started is None:
            started = at
        if not on and started is not None:
            found[started] = at, {order for t, order in rows if t < at and t + window > started}
            started = None
    return found


@pytest.mark.parametrize("seed", range(20))
def test_watch_equals_a_direct_count(seed):
    rng = random.Random(seed)
    rows = sorted({(rng.randrange(1, 150), rng.randrange(25)) for _ in range(rng.randrange(1, 45))})
    watch, found = BurstWatch(12, 4, {}), {}
    for at in sorted({t for t, _ in rows}):
        for started, ended, order in watch.add(at, [o for t, o in rows if t == at]):
            _, orders = found.get(started, (0, set()))
            found[started] = ended, orders | {order}
        assert len(watch.latest) <= 4
    assert found == _direct(rows, 12, 4)


@pytest.mark.parametrize("waves", [1, 4])
def test_alerts_are_the_same_for_any_batching_and_after_stops(spark, tmp_path, waves):
    rng = random.Random(9)
    rows = []
    for k in range(600):
        at = START + timedelta(minutes=37 * k + rng.randrange(30))
        customer = None if k % 50 == 0 else 1 if k % 3 else rng.randrange(2, 9)
        rows.append((rng.randrange(10**6) if k % 7 else k // 14, customer, "2024-01-01", -1.0, "USD", "X", at))
    rows += [(10**7 + k, 77, None, None, None, None, START + timedelta(days=5, minutes=k)) for k in range(5)]
    rows = sorted(rows + rows[5:9], key=lambda r: r[-1])
    frame = spark.createDataFrame(rows, RAW_ORDERS_SCHEMA)
    frame.coalesce(1).write.parquet(f"{tmp_path}/raw_orders.parquet")
    size, sink = -(-len(rows) // waves), f"{tmp_path}/alerts"
    for wave in range(waves):
        part = rows[wave * size : (wave + 1) * size]
        rng.shuffle(part)
        spark.createDataFrame(part, RAW_ORDERS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        # Each run ends with what has landed and goes on from the checkpoint.
        start_order_burst_alerts(spark, f"{tmp_path}/landing", sink, f"{tmp_path}/checkpoint").awaitTermination()
    got = burst_alerts(spark.read.schema(ALERT_LOG).parquet(sink), frame)
    assert_same_rows(got, duckdb_result(str(tmp_path), ORDER_BURST_ALERTS_SQL, ["raw_orders"]))
    assert got.where("customer_id = 77").count() == 1


def test_one_pass_serves_many_customers_and_forgets_quiet_ones():
    # customer, order, time, and start and end of the alert: 0 for orders to remember, -1 for those that came
    rows = [(1, 5, 10, 0, 0), (1, 6, 95, -1, 0), (1, 7, 96, -1, 0), (2, 8, 20, 0, 0), (3, 9, 99, -1, 0)]
    batches = [pa.RecordBatch.from_pylist([dict(zip("abcde", row))]) for row in rows]
    found = [tuple(row.values()) for batch in alerts._watch(50, 2, 100)(batches) for row in batch.to_pylist()]
    assert found == [(1, 6, None, 96, 145), (1, 7, None, 96, 145), (1, 6, 95, 96, 145), (1, 7, 96, 96, 145), (3, 9, 99, 0, 0)]
