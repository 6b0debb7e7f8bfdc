"""Customer journeys on small hand-made tables, against direct calculations."""

import random
from datetime import date, datetime, timedelta
from itertools import product as combinations

import pytest

from ledgerwise.plans.journeys import (
    orders_with_customer_at_purchase,
    purchase_sequences,
    time_to_second_order,
    visit_conversion,
)

FACTS = "order_id long, customer_id long, order_date string, ingested_at timestamp, usd_amount double"
HISTORY = "customer_id long, valid_from timestamp, full_name string, email string, phone string"
EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string"


def test_orders_show_the_record_on_file_at_the_end_of_their_day(spark):
    at = datetime(2024, 5, 1)
    history = spark.createDataFrame(
        [
            (1, datetime(2024, 3, 10, 12), "Old", "a@x", "1"),
            (1, datetime(2024, 3, 12), "New", "b@x", "2"),
            (2, datetime(2024, 4, 1), "Later", "c@x", "3"),
        ],
        HISTORY,
    )
    cases = {
        1: (1, "2024-03-09", None),
        2: (1, "2024-03-10", "Old"),  # extracted in the afternoon of the order day
        3: (1, "2024/03/11", "Old"),
        4: (1, "2024-03-12 00:00:00", "New"),
        5: (2, "2024-03-12", None),
        6: (3, "2024-03-12", None),
        7: (None, "2024-03-12", None),
        8: (1, None, None),
        9: (1, "2024-02-30", None),
    }
    rows = [(k, c, day, at, 1.0) for k, (c, day, _) in cases.items()]
    rows += [(10 + k, 1, "2025-01-01", at, 1.0) for k in range(200)] + [rows[0]]  # one dominant account, one copy
    got = orders_with_customer_at_purchase(spark.createDataFrame(rows, FACTS), history).collect()
    assert len(got) == len(rows)
    names = {r.order_id: r.full_name for r in got}
    assert {k: names[k] for k in cases} == {k: name for k, (_, _, name) in cases.items()}
    assert {n for k, n in names.items() if k >= 10} == {"New"}


def test_waiting_customers_stay_at_risk_until_the_last_day(spark):
    dim = spark.createDataFrame([(k, "2024-01-05") for k in range(1, 6)] + [(9, None)], "customer_id long, signup_date string")
    days = {1: ["2024-12-01", "2024-12-01", "2024-12-11", "2024-12-30"], 2: ["2024-12-01", "2024-12-11"]}
    days |= {3: ["2024-12-26"], 4: ["2024-12-01", "2024-12-21"], 5: ["2024-12-01"], 9: ["2024-12-01", "2025-01-02"]}
    rows = [(k, c, d, None, 1.0) for k, (c, each) in enumerate(days.items()) for d in each]
    got = time_to_second_order(dim, spark.createDataFrame(rows, FACTS)).collect()
    # Customer 3 has waited for 5 days only; customer 9's second order is after the last day.
    found = {(r.customer_cohort, r.days): (r.at_risk, r.second_orders, round(r.waiting_share, 12)) for r in got}
    assert found == {("2024-01", 10): (4, 2, 0.5), ("2024-01", 20): (2, 1, 0.25)}


def _followers(histories, sequence):
    count = 0
    for days in histories:
        at = 0
        for items in days:
            at += at < len(sequence) and sequence[at] in items
        count += at == len(sequence)
    return count


@pytest.mark.parametrize("seed", range(3))
def test_sequences_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    histories = [[set(rng.choices(range(5), k=rng.randint(1, 3))) for _ in range(rng.randint(1, 5))] for _ in range(30)]
    rows = [(c, p, date(2024, 1, 1 + d)) for c, days in enumerate(histories) for d, items in enumerate(days) for p in items]
    rows += [(99, 1000 + p, date(2024, 1, 1)) for p in range(300)]  # buys what nobody else does
    frame = spark.createDataFrame([*rows, rows[0]], "customer_id long, product_id long, day date")
    got = {tuple(r.products): (r.customers, r.share) for r in purchase_sequences(frame, 0.2).collect()}
    expected, length = {}, 1
    while True:
        found = {s: n for s in combinations(range(5), repeat=length) if (n := _followers(histories, s)) / 31 >= 0.2}
        if not found:
            break
        expected |= {s: (n, n / 31) for s, n in found.items()}
        length += 1
    assert got == expected and length > 2


def test_sequences_of_an_empty_table(spark):
    assert purchase_sequences(spark.createDataFrame([], "customer_id long, product_id long, day date")).count() == 0


def test_visits_split_at_gaps_and_run_past_midnight(spark):
    night = datetime(2024, 2, 1, 23, 50)

    def event(n, minutes, user=1, kind="view", extra=timedelta()):
        return n, night + timedelta(minutes=minutes) + extra, user, kind

    rows = [event(1, 0), event(2, 30, kind="purchase"), event(3, 60), event(3, 60), event(3, 60, kind="click")]
    rows += [event(4, 90, extra=timedelta(microseconds=1)), event(5, 0, user=2, kind="Purchase")]
    rows += [(6, None, 1, "view"), (7, night, None, "view"), (8, night, 2, None)]
    got = {(r.user_id, r.visit_start): tuple(r)[2:] for r in visit_conversion(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == {
        (1, night): (night + timedelta(minutes=60), 4, 1),
        (1, rows[5][1]): (rows[5][1], 1, 0),
        (2, night): (night, 2, 0),
    }
