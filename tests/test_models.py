"""How well models predict and estimates hold, on landed tables and on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercata import jobs
from mercata.models import commerce_models as models
from mercata.plans import analytics
from mercata.streaming.commerce import carrier_load_sliding


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return jobs.silver_of(spark, os.path.join(data_root, "sf0.01"), materialize=True)


def test_payment_failures_are_predicted(silver):
    trained = models.payment_failure_model(silver.payments, silver.orders)
    assert trained.auc >= 0.75
    assert trained.scored.count() == trained.scored_rows > 0
    assert trained.scored.filter("failure_probability between 0 and 1").count() == trained.scored_rows


def test_delay_model_scores_each_later_shipment_once(silver):
    trained = models.delivery_delay_model(silver.shipments, silver.orders)
    later = silver.shipments.filter(F.col("shipment_timestamp") >= F.lit(models.PAYMENT_CUTOFF))
    assert {r[0] for r in trained.scored.select("shipment_id").collect()} == {r[0] for r in later.select("shipment_id").collect()}


def test_churn_of_customers_who_stop_is_predicted(spark):
    # Made up: every customer buys each 20 days, and every second one stops for good at some time.
    start, rows = dt.datetime(2024, 1, 1), []
    for c in range(60):
        days = 100 + 10 * c if c % 2 else 800
        rows += [(f"O{c}-{d}", f"C{c:02d}", "completed", start + dt.timedelta(days=d), 10.0) for d in range(c % 20, days, 20)]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, order_timestamp timestamp, total_amount double")
    payments = spark.createDataFrame([], "order_id string, payment_status string, payment_timestamp timestamp")
    shipments = spark.createDataFrame([], "order_id string, shipment_status string, shipment_timestamp timestamp")
    trained = models.customer_churn_model(orders, payments, shipments)
    assert trained.auc > 0.9
    assert trained.train_rows > trained.scored_rows == trained.scored.select("customer_id").distinct().count() == 60


def test_customer_history_stops_before_its_date(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    orders = spark.createDataFrame(
        [("O1", "C1", "completed", day(1), 10.0), ("O2", "C1", "cancelled", day(3), 5.0), ("O3", "C1", "completed", day(8), 7.0), ("O4", "C2", "cancelled", day(1), 1.0)],
        "order_id string, customer_id string, order_status string, order_timestamp timestamp, total_amount double",
    )
    payments = spark.createDataFrame(
        [("O1", "failed", day(1)), ("O1", "paid", day(2)), ("O3", "failed", day(8))], "order_id string, payment_status string, payment_timestamp timestamp"
    )
    shipments = spark.createDataFrame([("O1", "delayed", day(8))], "order_id string, shipment_status string, shipment_timestamp timestamp")
    found = models.customer_history(orders, payments, shipments, [dt.date(2024, 1, 5), dt.date(2024, 1, 10)])
    rows = {(r["customer_id"], r["as_of"].day): tuple(r[c] for c in models.CHURN_FEATURES) for r in found.collect()}
    assert rows == {
        ("C1", 5): (4.0, 1.0, 10.0, 0.5, 0.0, 0.5),
        ("C1", 10): (2.0, 2.0, 17.0, pytest.approx(2 / 3), 1.0, pytest.approx(1 / 3)),
    }


def test_forecast_comes_near_held_out_weeks(silver):
    cut = dt.datetime(2025, 9, 1)  # a Monday
    past = silver.orders.filter(F.col("order_timestamp") < F.lit(cut))
    told = models.demand_forecast(silver.order_items, past, silver.products)
    assert told.agg(F.min("week_start")).first()[0] == cut.date()
    weekly = models.weekly_category_units(silver.order_items, silver.orders, silver.products)
    mean = weekly.filter(F.col("week_start") < F.lit(cut.date())).groupBy("category").agg(F.avg("units").alias("mean"))
    both = told.join(weekly, ["category", "week_start"], "left").fillna(0.0, ["units"]).join(mean, "category")
    ours, plain = both.agg(F.avg(F.abs(F.col("forecast_units") - F.col("units"))), F.avg(F.abs(F.col("mean") - F.col("units")))).first()
    assert ours <= 1.1 * plain


def test_recommendations_and_segments_cover_their_customers(silver):
    buyers = {r[0] for r in silver.orders.filter("order_status = 'completed'").select("customer_id").distinct().collect()}
    told = models.product_recommendations(silver.order_items, silver.orders).collect()
    assert {r["customer_id"] for r in told} <= buyers and len({(r["customer_id"], r["rank"]) for r in told}) == len(told)
    assert {r["product_id"] for r in told} <= {r[0] for r in silver.products.select("product_id").collect()}
    segments = models.customer_segments(silver.orders, silver.payments, silver.shipments).collect()
    assert {r["customer_id"] for r in segments} == buyers and len(segments) == len(buyers)
    assert len({r["segment"] for r in segments}) > 1


def _rank_error(values: list, estimate, share: float) -> float:
    """How far the estimate's place among the values is from ``share``."""
    below, upto = sum(v < estimate for v in values) / len(values), sum(v <= estimate for v in values) / len(values)
    return max(below - share, share - upto, 0.0)


def test_quantile_estimates_have_the_right_rank(silver):
    hours = (F.unix_micros("delivery_timestamp") - F.unix_micros("shipment_timestamp")) / 3.6e9
    delivered = silver.shipments.filter("shipment_status = 'delivered' and delivery_timestamp is not null")
    exact = {r[0]: r[1] for r in delivered.groupBy("carrier").agg(F.collect_list(F.round(hours, 4))).collect()}
    told = analytics.approx_delivery_hours_quantiles(silver.shipments).collect()
    assert {r["carrier"] for r in told} == set(exact)
    for r in told:
        for name, share in (("p50_hours", 0.5), ("p90_hours", 0.9), ("p99_hours", 0.99)):
            assert _rank_error(exact[r["carrier"]], round(r[name], 4), share) <= 0.01
    orders = silver.orders.filter("order_status = 'completed'").join(silver.customers.select("customer_id", "country"), "customer_id")
    totals = {r[0]: r[1] for r in orders.groupBy("country").agg(F.collect_list("total_amount")).collect()}
    for r in analytics.approx_order_value_quantiles(silver.orders, silver.customers).collect():
        for name, share in (("p50_total", 0.5), ("p90_total", 0.9), ("p99_total", 0.99)):
            assert _rank_error(totals[r["country"]], r[name], share) <= 0.01


def test_carrier_load_counts_each_shipment_in_every_window_over_it(spark):
    at = dt.datetime(2024, 5, 2, 10, 30)
    rows = [("DHL", "delayed", at), ("DHL", "delivered", at + dt.timedelta(hours=1)), ("UPS", "delivered", at)]
    shipments = spark.createDataFrame(rows, "carrier string, shipment_status string, shipment_timestamp timestamp")
    found = {(r["carrier"], r["window_start"]): (r["shipments"], r["delayed"]) for r in carrier_load_sliding(shipments).collect()}
    first = dt.datetime(2024, 5, 1, 11)
    expected = {("UPS", first + dt.timedelta(hours=k)): (1, 0) for k in range(24)}
    expected |= {("DHL", first + dt.timedelta(hours=k)): (1 + (k > 0), 1) for k in range(24)}
    expected[("DHL", first + dt.timedelta(hours=24))] = (1, 0)
    assert found == expected
