"""Record linkage and payment outages against what was planted, on made-up people and payments."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from mercata.plans.linkage import link_records
from mercata.plans.outages import payment_outages

PERSON = "id string, first_name string, last_name string, email string, country string, city string"


def typo(rng, text):
    at, kind = rng.randrange(len(text) - 1), rng.randrange(4)
    if kind == 3 and text[at] != text[at + 1]:
        return text[:at] + text[at + 1] + text[at] + text[at + 2:]
    return text[:at] + (text[at] * 2, "", "ø")[kind % 3] + text[at + 1:]


def people(rng, n):
    """Made-up people; first names repeat often, and every tenth has no last name."""
    def name(k):
        return "".join(rng.choice("bdfglmnrst") + rng.choice("aeiou") for _ in range(k))

    firsts = [name(3) for _ in range(25)]
    found = []
    for i in range(n):
        first, last = rng.choice(firsts), name(4)
        found.append((f"A{i}", first.title(), None if i % 10 == 0 else last, f"{first}.{last}@example.com", rng.choice(["ES", "MX"]), rng.choice(["Leon", "Lugo", "Toledo"])))
    return found


def test_finds_the_same_people_despite_typos(spark):
    rng = random.Random(11)
    left = people(rng, 300)
    right = []
    for i, (_, first, last, email, country, city) in enumerate(left[:200] + [(None, *p[1:]) for p in people(rng, 100)]):
        right.append((f"B{i}", typo(rng, first), last and typo(rng, last), None if i % 5 == 1 else typo(rng, email), country, "Cadiz" if i % 5 == 2 else city))
    links = link_records(spark.createDataFrame(left, PERSON), spark.createDataFrame(right, PERSON.replace("id", "record", 1)), "id", "record").collect()
    assert len({r[0] for r in links}) == len({r[1] for r in links}) == len(links)
    assert all(0.5 <= r["match_probability"] <= 1 for r in links)
    right_ones = sum(r["id"][1:] == r["record"][1:] and int(r["id"][1:]) < 200 for r in links)
    assert right_ones >= 0.95 * len(links) and right_ones >= 0.95 * 200


def test_each_record_is_linked_once(spark):
    twins = [(f"A{i}", "Ana", "Perez", None, "ES", "Leon") for i in range(3)]
    others = people(random.Random(2), 40)
    left = spark.createDataFrame(twins + [(f"C{p[0]}", *p[1:]) for p in others], PERSON)
    right = spark.createDataFrame([(f"B{i}", *twins[0][1:]) for i in range(2)] + others, PERSON)
    links = link_records(left, right.withColumnRenamed("id", "other"), "id", "other").collect()
    assert len(links) == 42 == len({r[0] for r in links}) == len({r[1] for r in links})


@pytest.mark.parametrize("rows", [[], [("A1", None, None, None, None, None), ("A2", "", "", "", "ES", "Leon")]])
def test_nothing_to_link(spark, rows):
    left = spark.createDataFrame(rows, PERSON)
    assert link_records(left, left.withColumnRenamed("id", "other"), "id", "other").count() == 0


def test_outages_are_whole_across_hours(spark):
    rng = random.Random(4)
    start, rows = dt.datetime(2024, 1, 1), []
    for i in range(600):
        at = start + dt.timedelta(minutes=10 * rng.randint(0, 900))
        rows.append((f"P{i:03}", f"O{rng.randint(0, 50)}", at, rng.choice(["paypal", "wallet"]), rng.choice(["paid", "failed", "failed", "failed", "pending"]), i))
    want = []
    for method in ("paypal", "wallet"):
        tried = sorted((r[2], r[0], r) for r in rows if r[3] == method and r[4] != "pending")
        runs = [(status, [r for *_, r in run]) for status, run in groupby(tried, key=lambda t: t[2][4])]
        for (status, run), following in zip(runs, [*runs[1:], None]):
            if status == "failed" and len(run) >= 3:
                want.append((method, run[0][0], run[0][2], run[-1][2], len(run), len({r[1] for r in run}), sum(r[5] for r in run), following and following[1][0][2]))
    payments = spark.createDataFrame(rows, "payment_id string, order_id string, payment_timestamp timestamp, payment_method string, payment_status string, payment_amount int")
    assert sorted(map(tuple, payment_outages(payments.repartition(5)).collect())) == sorted(want)
    assert any((r[3] - r[2]).total_seconds() > 7200 for r in want)
