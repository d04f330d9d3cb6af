"""Drift of landed loads against plain Python, on made-up payments."""

from __future__ import annotations

import datetime as dt
import random
import re
from math import sqrt

import pytest

from mercata.plans.drift import WATCHED, LoadHistory, drift
from tests.conftest import bronze_frame

START = dt.datetime(2024, 1, 1)


def payments(spark, loads):
    rows = [(("PAY", "ORD", "", "", "", text, "USD"), START + dt.timedelta(days=day), "f.csv") for day, texts in loads.items() for text in texts]
    return bronze_frame(spark, "payments", rows)


def report(history):
    found = history.report().filter("table_name = 'payments'").collect()
    return {(r["_ingestion_timestamp"] - START).days: tuple(r)[3:] for r in found}


def tables(spark, frame):
    return lambda entity: frame if entity == "payments" else bronze_frame(spark, entity, [])


def expected(loads):
    want, before = {}, []
    for day, texts in sorted(loads.items()):
        values = [float(t) for t in texts if t not in (None, "", "n/a")]
        n, m = len(values), len(before)
        distance = None
        if n and m:
            distance = max(abs(sum(v <= x for v in values) / n - sum(v <= x for v in before) / m) for x in {*values, *before})
        want[day] = (n, m, distance, bool(distance) and distance > 0.1 + 2 * sqrt(1 / n + 1 / m))
        before += values
    return want


@pytest.fixture(scope="module")
def loads():
    rng = random.Random(5)
    found = {day: [f"{rng.choice([9.99, 20, rng.lognormvariate(4, 1)]):.2f}" for _ in range(rng.choice([1, 5, 60]))] for day in range(21)}
    found[4] = ["n/a", None, ""]
    found[21] = [f"{rng.lognormvariate(4, 1):.2f}" for _ in range(1500)]  # more values than a summary has slots
    found[22] = [f"{1.5 * float(t):.2f}" for t in found[21]]
    found[23] = [f"{rng.lognormvariate(4, 1):.2f}" for _ in range(400)]
    return found


def test_distances_equal_plain_python(spark, tmp_path, loads):
    history = LoadHistory(spark, str(tmp_path))
    history.take(tables(spark, payments(spark, loads)))
    got, want = report(history), expected(loads)
    assert got.keys() == want.keys()
    for day in want:
        exact = day < 21  # short loads are summarised without loss
        assert got[day] == (*want[day][:2], want[day][2] and pytest.approx(want[day][2], abs=1e-9 if exact else 0.008), want[day][3]), day
    assert got[22][3] and not got[23][3] and got[4] == (0, got[4][1], None, False)


def test_later_loads_change_nothing(spark, tmp_path, loads):
    history = LoadHistory(spark, str(tmp_path))
    early = {day: texts for day, texts in loads.items() if day < 9}
    history.take(tables(spark, payments(spark, early)))
    first = report(history)
    history.take(tables(spark, payments(spark, loads)))
    history = LoadHistory(spark, str(tmp_path))
    second = report(history)
    assert first == {day: second[day] for day in early}
    whole = LoadHistory(spark, str(tmp_path / "whole"))
    whole.take(tables(spark, payments(spark, loads)))
    assert second == report(whole)


def test_no_loads(spark, tmp_path):
    history = LoadHistory(spark, str(tmp_path))
    history.take(lambda entity: bronze_frame(spark, entity, []))
    assert set(WATCHED) and history.report().count() == 0


def test_blocks_of_loads_are_dealt_to_many_tasks(spark):
    slots = "array<struct<value: bigint, below: bigint, up_to: bigint>>"
    loads = [("orders", "tax_amount", dt.datetime(2024, 1, day), 1, [(day, 0, 1)]) for day in range(1, 9)]
    summaries = spark.createDataFrame(loads, f"table_name string, column_name string, _ingestion_timestamp timestamp, value_count bigint, slots {slots}")
    plan = drift(summaries)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(table_name#\d+, column_name#\d+, level#\d+, pair#\d+", plan)
