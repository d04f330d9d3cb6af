"""Waiting times, purchase sequences and expected revenue against plain Python, on made-up customers and parcels."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from mercata.models.lifetime_value import lifetime_value
from mercata.operators.baskets import frequent_sequences
from mercata.plans.journeys import category_paths, delivery_time_survival

START = dt.datetime(2024, 1, 1)


def test_undelivered_share(spark):
    rng = random.Random(1)
    rows = [("DHL", "delivered", START, None)]  # says nothing
    for carrier in ("DHL", "UPS"):
        for _ in range(80):
            sent = START + dt.timedelta(minutes=rng.randint(0, 9000))
            done = sent + dt.timedelta(minutes=rng.randint(30, 900)) if rng.random() < 0.7 else None
            rows.append((carrier, "delivered" if done else "shipped", sent, done))
    shipments = spark.createDataFrame(rows, "carrier string, shipment_status string, shipment_timestamp timestamp, delivery_timestamp timestamp")
    latest = max(t for r in rows[1:] for t in r[2:] if t)
    want = {}
    for carrier in ("DHL", "UPS"):
        waits = [(int(((done or latest) - sent).total_seconds() // 3600), done is not None) for c, _, sent, done in rows[1:] if c == carrier]
        share = 1.0
        for hours in sorted({h for h, done in waits if done}):
            risk, events = sum(h >= hours for h, _ in waits), sum(h == hours and done for h, done in waits)
            share *= 1 - events / risk
            want[carrier, hours] = (risk, events, pytest.approx(share))
    assert {(r[0], r[1]): tuple(r)[2:] for r in delivery_time_survival(shipments).collect()} == want


def test_everyone_delivered_leaves_nobody_waiting(spark):
    rows = [("DHL", "delivered", START, START + dt.timedelta(hours=h)) for h in (1, 1, 3)]
    shipments = spark.createDataFrame(rows, "carrier string, shipment_status string, shipment_timestamp timestamp, delivery_timestamp timestamp")
    assert [r["undelivered_share"] for r in delivery_time_survival(shipments).orderBy("hours").collect()] == [pytest.approx(1 / 3), 0.0]


def contained(path) -> set:
    """All patterns of a path, as tuples of sorted steps."""
    found = {()}
    for step in path:
        parts = [c for n in range(1, len(step) + 1) for c in combinations(sorted(step), n)]
        found |= {(*p, c) for p in found for c in parts}
    return found - {()}


@pytest.mark.parametrize("support", ["0.1", "0.3"])
def test_sequences_equal_brute_force(spark, support):
    rng = random.Random(3)
    paths = []
    for _ in range(30):  # 0.1 * 30 is a little above 3 in floating point
        items = rng.sample("ABCDE", rng.randint(1, 5))
        cut = sorted(rng.sample(range(1, len(items)), rng.randint(0, len(items) - 1)))
        paths.append([items[a:b] for a, b in zip([0, *cut], [*cut, len(items)])])
    counts = Counter(p for path in paths for p in contained(path))
    found = frequent_sequences(spark.createDataFrame([(p,) for p in paths], "sequence array<array<string>>"), support, 5).collect()
    least = 3 if support == "0.1" else 9
    want = {p: (sum(map(len, p)), n, n / 30) for p, n in counts.items() if n >= least}
    assert {tuple(map(tuple, r[0])): tuple(r)[1:] for r in found} == want


def test_paths_follow_first_purchases(spark):
    orders = [("o1", "c1", START, "completed"), ("o2", "c1", START + dt.timedelta(days=1), "completed"), ("o3", "c1", START - dt.timedelta(days=9), "pending")]
    lines = [("o1", "p1"), ("o1", "p2"), ("o2", "p1"), ("o2", "p3"), ("o3", "p4")]
    products = [("p1", "Toys"), ("p2", "Books"), ("p3", "Home"), ("p4", "Home")]
    paths = category_paths(
        spark.createDataFrame(lines, "order_id string, product_id string"),
        spark.createDataFrame(orders, "order_id string, customer_id string, order_timestamp timestamp, order_status string"),
        spark.createDataFrame(products, "product_id string, category string"),
    )
    assert [(r[0], [sorted(s) for s in r[1]]) for r in paths.collect()] == [("c1", [["Books", "Toys"], ["Home"]])]


def test_expected_revenue_beats_repeating_last_year(spark):
    rng = random.Random(7)
    as_of, rows, future, last = START, [], Counter(), Counter()
    for c in range(200):
        rate, worth = rng.gammavariate(20, 0.4), rng.gauss(100, 15)
        for day in range(730):
            if rng.random() < rate / 365:
                value, at = max(rng.gauss(worth, 40), 1.0), as_of + dt.timedelta(days=day - 365, hours=3)
                rows.append((f"c{c}", at, value))
                (future if at >= as_of else last)[f"c{c}"] += value
    orders = spark.createDataFrame(rows, "customer_id string, order_timestamp timestamp, total_amount double")
    got = {r["customer_id"]: r for r in lifetime_value(orders, as_of).collect()}
    assert set(got) == set(last)
    assert all(r["expected_revenue"] == pytest.approx(r["expected_orders"] * r["expected_order_value"]) for r in got.values())
    total, actual = sum(r["expected_revenue"] for r in got.values()), sum(future[c] for c in got)
    assert abs(total - actual) < 0.15 * actual
    assert sum(abs(r["expected_revenue"] - future[c]) for c, r in got.items()) < 0.87 * sum(abs(last[c] - future[c]) for c in got)
    before = orders.filter(f"order_timestamp < timestamp'{as_of}'")
    assert sorted(map(tuple, lifetime_value(before, as_of).collect())) == sorted(map(tuple, got.values()))
    assert lifetime_value(orders.limit(0), as_of).count() == 0
    one = spark.createDataFrame([("a", START - dt.timedelta(hours=1), 5.0)], orders.schema)
    assert all(v >= 0 for v in tuple(lifetime_value(one, as_of).first())[1:])
