"""Stored tables, and reports derived from marts and rejections, against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercata import jobs
from mercata.plans import analytics, gold
from mercata.session import shared_dir
from mercata.sources.store import LakeStore


def test_replace_keeps_old_rows_until_new_ones_are_complete(spark):
    store = LakeStore(spark, f"{shared_dir(spark)}/replaced")
    first = store.write(spark.range(3), "ops", "numbers")
    with pytest.raises(Exception, match="stop here"):
        store.write(spark.range(5).select(F.raise_error(F.lit("stop here")).alias("id")), "ops", "numbers")
    assert store.read("ops", "numbers").count() == 3
    grown = store.write(first.union(spark.range(3, 5)).withColumn("twice", F.col("id") * 2), "ops", "numbers")
    assert sorted(map(tuple, grown.collect())) == [(k, 2 * k) for k in range(5)]
    assert first.count() == 3


@pytest.mark.parametrize(("job", "table"), [(jobs.silver_customers, "silver.customers"), (jobs.daily_revenue, "gold.daily_revenue"), (jobs.cdc_merge_orders, "ops.orders")])
def test_job_returns_the_table_it_stored(spark, sf_small, job, table):
    for _ in range(2):
        rows = Counter(map(str, job(spark, sf_small).collect()))
        assert rows and rows == Counter(map(str, spark.table(table).collect()))


def test_mart_previews_show_the_first_rows(spark, sf_small):
    marts = jobs.marts(spark, sf_small)
    shown = defaultdict(list)
    for row in gold.mart_previews(marts).orderBy("mart", "position").collect():
        shown[row["mart"]].append(row)
    assert set(shown) == set(gold.MART_NAMES)
    for name, rows in shown.items():
        assert [r["position"] for r in rows] == list(range(1, min(10, marts[name].count()) + 1))
    best = sorted(marts["customer_revenue"].collect(), key=lambda r: (-r["lifetime_revenue"], r["customer_id"], r["currency"]))[:10]
    assert [r["customer_id"] for r in shown["customer_revenue"]] == [r["customer_id"] for r in best]
    newest = sorted({r["payment_date"] for r in marts["payment_success_rate"].collect()})[-1]
    assert shown["payment_success_rate"][0]["payment_date"] == newest


def test_rejections_summary_adds_up(spark, sf_small):
    rejected = Counter((r["table_name"], r["_ingestion_timestamp"], r["stage"], r["rule"]) for r in jobs.silver_rejections(spark, sf_small).collect())
    rows = jobs.silver_rejections_summary(spark, sf_small).collect()
    assert {(r["table_name"], r["_ingestion_timestamp"], r["stage"], r["rule"]): r["rejected_rows"] for r in rows} == rejected
    per_load = Counter()
    for r in rows:
        per_load[r["table_name"], r["_ingestion_timestamp"], r["landed_rows"]] += r["rejected_rows"]
    assert len({k[:2] for k in per_load}) == len(per_load) and all(n <= landed for (*_, landed), n in per_load.items())


def test_concentration_counts_across_ranges(spark):
    """Made-up revenue with ties, a currency without revenue, and one that holds most customers."""
    rows = [(f"C{k:04}", "USD", Decimal(k % 50)) for k in range(900)] + [("C1", "EUR", Decimal(7)), ("C2", "CLP", Decimal(0))]
    got = {(r["currency"], r["customer_id"]): r for r in analytics.revenue_concentration(spark.createDataFrame(rows, "customer_id string, currency string, lifetime_revenue decimal(24,2)")).collect()}
    assert len(got) == len(rows)
    usd, total, running = sorted((r for r in rows if r[1] == "USD"), key=lambda r: (-r[2], r[0])), sum(r[2] for r in rows if r[1] == "USD"), 0
    for at, (customer, _, revenue) in enumerate(usd, 1):
        running += revenue
        row = got["USD", customer]
        assert (row["revenue_position"], row["cumulative_revenue"]) == (at, running)
        assert row["cumulative_share"] == pytest.approx(float(running / total)) and row["customer_share"] == pytest.approx(at / 900)
    assert got["CLP", "C2"]["revenue_share"] is None and got["EUR", "C1"]["cumulative_share"] == 1


def test_timeline_follows_every_order(spark):
    """Made-up orders: one delivered, one partly delivered, one paid only, one untouched, one cancelled."""
    at = lambda hour: F.expr(f"timestamp'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, {hour})")
    orders = spark.createDataFrame([(k, "cancelled" if k == "E" else "completed") for k in "ABCDE"], "order_id string, order_status string").withColumn("order_timestamp", at(0))
    payments = spark.createDataFrame([("A", "failed", 1), ("A", "paid", 3), ("A", "paid", 2), ("B", "paid", 1), ("C", "paid", 1), ("D", "failed", 1)], "order_id string, payment_status string, h int")
    shipments = spark.createDataFrame([("A", 5, 9), ("A", 6, 8), ("B", 4, 9), ("B", 4, None)], "order_id string, s int, d int")
    rows = analytics.fulfillment_timeline(
        orders, payments.withColumn("payment_timestamp", at("h")), shipments.select("order_id", at("s").alias("shipment_timestamp"), at("d").alias("delivery_timestamp"))
    ).collect()
    assert {r["order_id"]: (r["hours_to_payment"], r["hours_to_shipment"], r["hours_to_delivery"], r["stage"]) for r in rows} == {
        "A": (2, 5, 9, "delivered"), "B": (1, 4, None, "shipped"), "C": (1, None, None, "paid"), "D": (None, None, None, "placed"), "E": (None, None, None, "cancelled"),
    }
