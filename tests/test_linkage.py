"""Record linkage on made-up people: misspelt names, reformatted phones, moved email addresses."""

import random

import pytest

from ledgerwise.operators import linkage
from ledgerwise.operators.linkage import link_customer_records

SCHEMA = "customer_id long, full_name string, email string, phone string, signup_date string"


@pytest.fixture(scope="module")
def people():
    """Customers 0 to 599; every third has a second record, numbered from 10,000 on, all made up."""
    rng = random.Random(5)
    first = ["".join(rng.choices("abdeilmnorst", k=rng.randint(4, 7))) for _ in range(60)]
    rows = []
    for k in range(600):
        name = f"{rng.choice(first)} {rng.choice(first)}son"
        phone, mailbox = f"1555{rng.randint(0, 9_999_999):07d}", f"{name.replace(' ', '.')}{rng.randint(1, 99)}"
        if k < 90:  # a shared switchboard
            phone = "15550001000"
        rows.append((k, name, f"{mailbox}@shop.example" if k % 10 else None, phone, None))
        if k % 3 == 0:
            other = rows[-1][2] and f" {mailbox.upper()}@mail.example "
            rows.append((10_000 + k, f" {name[:-1]}", other, phone[1:] if k % 4 else "", "2024-01-01"))
    return rows


def test_second_records_are_found_and_strangers_are_not(spark, people):
    pairs = {(r.customer_id, r.other_customer_id): r.match_probability for r in link_customer_records(spark.createDataFrame(people, SCHEMA)).collect()}
    # Without an email and a phone there is nothing to compare a record on.
    planted = {(k, 10_000 + k) for k in range(0, 600, 3) if k % 10 or k % 4}
    assert len(planted & set(pairs)) > 0.97 * len(planted)
    assert len(set(pairs) - planted) < 0.03 * len(planted)
    assert all(0.5 <= p <= 1 for p in pairs.values())


def test_crowded_values_lose_no_pair(spark, people, monkeypatch):
    frame = spark.createDataFrame(people, SCHEMA)
    found = {tuple(r)[:2] for r in link_customer_records(frame).collect()}
    monkeypatch.setattr(linkage, "CROWDED", 1_000)
    assert {tuple(r)[:2] for r in link_customer_records(frame).collect()} == found


def test_pairs_with_the_same_email_are_left_out(spark, people):
    copies = [(20_000 + k, name, f" {email.upper()}", phone, None) for k, name, email, phone, _ in people[200:260] if email]
    pairs = link_customer_records(spark.createDataFrame(people + copies, SCHEMA)).collect()
    assert not [r for r in pairs if r.other_customer_id == 20_000 + r.customer_id]


def test_nothing_to_compare(spark):
    rows = [(k, None, ["unknown@domain.com", "n/a", None, ""][k % 4], "", None) for k in range(12)]
    assert link_customer_records(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert link_customer_records(spark.createDataFrame([], SCHEMA)).count() == 0
