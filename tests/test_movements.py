"""Movements between month-ends, against sums over plain rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from tieout.config import BUCKETS
from tieout.operators import movements

MONTHS = [dt.date(2026, 1, 31), dt.date(2026, 3, 31), dt.date(2026, 4, 30)]
LEDGER = "batch_id string, customer_key string, invoice_number string, txn_type string, txn_date date, amount decimal(19,4), direction string, reported_bucket string"


@pytest.fixture(scope="module")
def books(spark):
    """A made-up ledger of one tenant over three month-ends, with nulls and repeated items."""
    rng = random.Random(5)
    rows = []
    for month in range(3):
        for _ in range(150):
            rows.append((
                f"b{month}", rng.choice(["acme", "beta", None]), rng.choice(["1", "2", "3", None]), rng.choice(["Invoice", "Payment"]), rng.choice([dt.date(2025, 12, 5), None]),
                Decimal(rng.randint(1, 9)), rng.choice(["increase", "decrease"]), rng.choice([*BUCKETS, None]),
            ))
        rows.append((f"b{month}", f"only-{month}", "9", "Invoice", None, Decimal(7), "increase", None))
    snapshots = [("t", m, "aging_detail", f"b{i}") for i, m in enumerate(MONTHS)]
    calendar = movements.detail_calendar(spark.createDataFrame(snapshots, "tenant_id string, as_of_date date, report_type string, batch_id string"))
    return rows, spark.createDataFrame(rows, LEDGER), calendar


def by_item(rows, batch):
    items = defaultdict(lambda: [Decimal(0), -1])
    for b, *item, amount, direction, bucket in rows:
        if b == batch:
            entry = items[tuple(item)]
            entry[0] += amount if direction == "increase" else -amount
            entry[1] = max(entry[1], BUCKETS.index(bucket) if bucket else -1)
    return {k: (a, BUCKETS[b] if b >= 0 else "None") for k, (a, b) in items.items()}


def test_rollforward_and_migration(books):
    rows, ledger, calendar = books
    moves = movements.item_movements(ledger, calendar).cache()
    forward = {r["as_of_date"]: r for r in movements.ar_rollforward(moves, calendar).collect()}
    migration = movements.aging_migration(moves).collect()
    assert set(forward) == set(MONTHS[1:])
    for i, month in enumerate(MONTHS[1:], 1):
        past, now = by_item(rows, f"b{i - 1}"), by_item(rows, f"b{i}")
        r = forward[month]
        assert r["opening_ar"] == sum(a for a, _ in past.values()) and r["closing_ar"] == sum(a for a, _ in now.values())
        assert r["closing_ar"] == r["opening_ar"] + r["new_ar"] - r["cleared_ar"] + r["changed_ar"]
        assert r["new_items"] == len(now.keys() - past.keys()) and r["cleared_items"] == len(past.keys() - now.keys())
        assert r["changed_items"] == sum(past[k][0] != now[k][0] for k in past.keys() & now.keys())
        expected = defaultdict(int)
        for key in past.keys() | now.keys():
            expected[past[key][1] if key in past else "New", now[key][1] if key in now else "Cleared"] += 1
        assert {(m["from_bucket"], m["to_bucket"]): m["items"] for m in migration if m["as_of_date"] == month} == expected
        assert sum(m["from_amount"] for m in migration if m["as_of_date"] == month) == r["opening_ar"]


def test_chances_follow_chains_of_moves():
    moves = pd.DataFrame(
        [("t", "Current", "1 - 30", 50.0), ("t", "Current", "Cleared", 50.0), ("t", "1 - 30", "> 90", 25.0), ("t", "1 - 30", "Current", 25.0),
         ("t", "31 - 60", "Cleared", 5.0), ("t", "> 90", "Cleared", 9.0)],
        columns=["tenant_id", "from_bucket", "to_bucket", "amount"],
    )
    chance = movements.reach_chances(moves).set_index("bucket")["over_90_chance"]
    # x = y / 2 and y = 1 / 2 + x / 2 for Current and 1 - 30
    assert chance["Current"] == pytest.approx(1 / 3) and chance["1 - 30"] == pytest.approx(2 / 3)
    assert chance["> 90"] == 1 and chance["31 - 60"] == 0 and chance["61 - 90"] == 0


def test_bad_debt_counts_positive_items(books):
    rows, ledger, calendar = books
    moves = movements.item_movements(ledger, calendar)
    out = {r["bucket"]: r for r in movements.bad_debt(moves, movements.items_of_latest(ledger, calendar)).collect()}
    expected = defaultdict(Decimal)
    for amount, bucket in by_item(rows, "b2").values():
        if amount > 0:
            expected[bucket] += amount
    assert {b: r["open_amount"] for b, r in out.items()} == expected
    assert out["> 90"]["over_90_chance"] == 1 and out["None"]["as_of_date"] == MONTHS[2]


def test_invoices_until_paid(spark, books):
    _, _, calendar = books
    day = dt.date
    rows = [
        ("b0", "acme", "1", day(2026, 1, 1), day(2026, 1, 30), Decimal(10)),   # paid in March, late
        ("b0", "acme", "2", None, None, Decimal(3)), ("b2", "acme", "2", None, None, Decimal(4)),  # open, a gap between
        ("b1", "acme", None, day(2026, 3, 1), day(2026, 5, 1), Decimal(5)), ("b1", "acme", None, day(2026, 3, 1), None, Decimal(6)),  # paid in April
    ]
    invoices = spark.createDataFrame(rows, "batch_id string, customer_key string, invoice_number string, txn_date date, due_date date, reported_balance decimal(19,4)")
    r = movements.payment_behaviour(movements.invoice_lives(invoices, calendar)).first()
    assert (r["paid_invoices"], r["open_invoices"], r["late_invoices"]) == (2, 1, 1)
    assert (r["paid_amount"], r["open_amount"]) == (Decimal(21), Decimal(4))
    assert r["avg_days_to_pay"] == ((day(2026, 3, 31) - day(2026, 1, 1)).days + (day(2026, 4, 30) - day(2026, 3, 1)).days) / 2


def test_cash_rollforward_finds_changed_month(spark):
    day = dt.date
    batches = spark.createDataFrame(
        [("g1", "t", day(2026, 1, 31), "general_ledger", dt.datetime(2026, 2, 1), "loaded"), ("g2", "t", day(2026, 2, 28), "general_ledger", dt.datetime(2026, 3, 1), "loaded")],
        "batch_id string, tenant_id string, as_of_date date, report_type string, received_at timestamp, status string",
    )
    accounts = spark.createDataFrame(
        [("g1", "10000", Decimal(100), Decimal(120)), ("g2", "10000", Decimal(100), Decimal(95))],
        "batch_id string, account_number string, opening_balance decimal(19,4), ending_balance decimal(19,4)",
    )
    moved = spark.createDataFrame(
        [("g1", "10000", day(2026, 1, 5), Decimal(20)), ("g2", "10000", day(2026, 1, 5), Decimal(25)), ("g2", "10000", day(2026, 2, 5), Decimal(-30))],
        "batch_id string, account_number string, txn_date date, amount decimal(19,4)",
    )
    first, second = movements.cash_rollforward(batches, accounts, moved).orderBy("as_of_date").collect()
    assert first["prev_as_of_date"] is None and first["prev_restated"] is None and first["money_in"] == 20
    assert (second["money_in"], second["money_out"], second["prev_ending"], second["prev_restated"], second["closed_change"]) == (25, 30, 120, 125, 5)
