"""Alerts, while orders stream in, on customers who place unusually many orders within a day.

State is kept per customer: the latest few orders, no more than the threshold, and the alert that is
on, if any. They tell when the alert will end unless another order comes, so every order of an alert
is reported with the alert's end as known then, and the alert shows up with the order that starts it.

Every micro-batch reads the state that the one before it left, goes through the orders of each customer
in turn, and writes its alerts and the new state under its batch id. A replayed batch replaces its own
output. Customers without active orders are not in the new state.

Orders must land in the order of their extraction, as the landing folders of the other streams do.
Within a micro-batch they may come in any order.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwise.sources.batch_log import BatchLog
from ledgerwise.sources.schemas import RAW_ORDERS_SCHEMA
from ledgerwise.streaming.jobs import FILES_PER_BATCH, foreach_batch, read_landing

ALERT_LOG = "customer_id long, started_at timestamp, ended_at timestamp, order_id long"
# An order to remember, or one of an alert: times are in microseconds, and started and ended are 0 while no
# alert is on. Orders that just came have no start yet (-1), orders reported for an alert no time.
_COLUMNS = ["customer_id", "order_id", "at", "started", "ended"]
_WATCHED = ", ".join(f"{name} long" for name in _COLUMNS)
# Rows that a task hands on together.
ROWS_TOGETHER = 50_000


class BurstWatch:
    """The latest orders of one customer, and the alert that they are part of."""

    def __init__(self, window: int, threshold: int, latest: dict[int, int], started: int = 0, ended: int = 0):
        self.window, self.threshold = window, threshold
        self.latest, self.started, self.ended = latest, started, ended

    def add(self, at: int, orders: list[int]) -> list[tuple[int, int, int]]:
        """Take in the orders extracted at one moment; returns start, end and order id of what belongs to an alert."""
        for order in orders:
            self.latest.pop(order, None)
            self.latest[order] = at
        found = []
        if len(self.latest) < self.threshold:
            return found
        active = {order: t for order, t in self.latest.items() if t > at - self.window}
        if len(active) >= self.threshold:
            # An order that comes just as the alert would have ended keeps it on.
            new = not self.started or self.ended < at
            self.started = at if new else self.started
            self.ended = list(active.values())[-self.threshold] + self.window
            found = [(self.started, self.ended, order) for order in (active if new else orders)]
        self.latest = dict(list(self.latest.items())[-self.threshold :])
        return found


def _watch(window: int, threshold: int, latest: int):
    """Goes through rows sorted by customer, those to remember first, then by time."""

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(_COLUMNS)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_COLUMNS)

    def watch(batches):
        rows = (row for batch in batches for row in zip(*(c.to_numpy().tolist() for c in batch.columns), strict=True))
        out = []
        for customer_id, own in groupby(rows, key=itemgetter(0)):
            customer = BurstWatch(window, threshold, {})
            for (came, at), together in groupby(own, key=lambda row: (row[3] == -1, row[2])):
                if came:
                    orders = list(dict.fromkeys(row[1] for row in together))
                    out += [(customer_id, order, None, started, ended) for started, ended, order in customer.add(at, orders)]
                else:
                    for _, order, _, customer.started, customer.ended in together:
                        customer.latest[order] = at
                if len(out) >= ROWS_TOGETHER:
                    yield pack(out)
                    out = []
            # An order that comes just as the alert would have ended keeps it on.
            if max(customer.latest.values()) + window >= latest:
                out += [(customer_id, order, at, customer.started, customer.ended) for order, at in customer.latest.items()]
        yield pack(out)

    return watch


def start_order_burst_alerts(
    spark: SparkSession,
    orders_landing: str,
    sink: str,
    checkpoint: str,
    hours: int = 24,
    threshold: int = 5,
    trigger: dict | None = None,
    max_files: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append to ``sink`` the orders of customers with ``threshold`` different orders within ``hours``.

    All orders with a customer count, valid or not. Read the alerts with ``burst_alerts``.
    """
    log, window = BatchLog(spark, sink), hours * 3_600_000_000

    def state_after(batch_id: int) -> str:
        return f"{checkpoint}/customers/after_batch={batch_id}"

    def watch(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("at")).first()[0] or 0
        rows = batch.selectExpr("customer_id", "order_id", "at", "-1L as started", "0L as ended")
        if batch_id:
            rows = rows.unionByName(batch.sparkSession.read.schema(_WATCHED).parquet(state_after(batch_id - 1)))
        dealt = rows.repartition("customer_id")
        dealt = dealt.sortWithinPartitions("customer_id", F.col("started") == -1, "at", "order_id")
        watched = dealt.mapInArrow(_watch(window, threshold, latest), _WATCHED).persist()
        found = watched.where("at is null").select(
            "customer_id",
            F.timestamp_micros("started").alias("started_at"),
            F.timestamp_micros("ended").alias("ended_at"),
            "order_id",
        )
        log.write(found, batch_id)
        watched.where("at is not null").write.mode("overwrite").parquet(state_after(batch_id))
        watched.unpersist()

    stream = read_landing(spark, orders_landing, RAW_ORDERS_SCHEMA, max_files)
    orders = stream.where("customer_id is not null and order_id is not null and ingested_at is not null")
    placed = orders.select("customer_id", "order_id", F.unix_micros("ingested_at").alias("at"))
    return foreach_batch(placed, checkpoint, watch, trigger)


def burst_alerts(log: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per alert in the sink; alerts that outlast the latest of ``orders`` have no end yet."""
    latest = orders.agg(F.max("ingested_at").alias("latest"))
    alerts = log.groupBy("customer_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.countDistinct("order_id").alias("orders")
    )
    ended = F.when(F.col("ended_at") <= F.lit(latest.first()["latest"]), F.col("ended_at"))
    return alerts.select("customer_id", "started_at", ended.alias("ended_at"), "orders")


# --- Reference SQL (DuckDB) ---------------------------------------------------------

ORDER_BURST_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT customer_id, order_id, ingested_at AS t FROM raw_orders WHERE customer_id IS NOT NULL),
c AS (
  SELECT *, least(t + INTERVAL 24 HOUR, lead(t) OVER (PARTITION BY customer_id, order_id ORDER BY t)) AS u FROM r),
d AS (SELECT customer_id, t AS moment, 1 AS n FROM c UNION ALL SELECT customer_id, u, -1 FROM c),
s AS (SELECT customer_id, moment, sum(n) AS n FROM d GROUP BY ALL),
k AS (SELECT customer_id, moment, sum(n) OVER (PARTITION BY customer_id ORDER BY moment) >= 5 AS bursts FROM s),
e AS (SELECT *, lag(bursts, 1, FALSE) OVER (PARTITION BY customer_id ORDER BY moment) AS before FROM k),
b AS (SELECT *, lead(moment) OVER (PARTITION BY customer_id ORDER BY moment) AS stopped FROM e WHERE bursts <> before)
SELECT b.customer_id, b.moment AS started_at,
       CASE WHEN stopped <= (SELECT max(ingested_at) FROM raw_orders) THEN stopped END AS ended_at,
       count(DISTINCT r.order_id) AS orders
FROM b JOIN r ON r.customer_id = b.customer_id AND r.t < b.stopped AND r.t + INTERVAL 24 HOUR > b.moment
WHERE b.bursts GROUP BY ALL
"""
