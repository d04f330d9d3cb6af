"""Expected orders and revenue per customer, from purchase rates that borrow strength from all customers.

A customer with few orders says little about their own rate, so rates are drawn
towards the mean of all customers: orders are taken as Poisson counts whose rates
follow a gamma distribution over customers, and order values as drawn around a customer's
own mean, which varies around the overall mean. Both distributions are fitted by
moments, from sums over customers that Spark computes in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lifetime_value(orders: DataFrame, as_of: dt.datetime, days: int = 365) -> DataFrame:
    """(customer_id, expected_orders, expected_order_value, expected_revenue) for the ``days`` after ``as_of``.

    ``orders`` are completed orders; those from ``as_of`` on are not looked at.
    Without any earlier order the result is empty.
    """
    value = F.col("total_amount").cast("double")
    past = orders.filter(F.col("order_timestamp") < F.lit(as_of))
    buyers = past.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("paid"), F.sum(value * value).alias("squares"), F.min("order_timestamp").alias("first")
    )
    n, mean = F.col("n"), F.col("paid") / F.col("n")
    sums = buyers.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("n").alias("orders"),
        F.sum(n * n).alias("orders_squared"),
        F.sum("paid").alias("paid"),
        F.sum(F.col("squares") - n * mean * mean).alias("within"),
        F.sum(n * mean * mean).alias("between"),
        ((F.lit(as_of).cast("timestamp").cast("double") - F.min("first").cast("double")) / 86_400).alias("history"),
    ).first()
    if not sums["buyers"]:
        shape, history, pull, overall = 0.0, 1.0, 0.0, 0.0
    else:
        history = max(sums["history"], 1.0)
        average = sums["orders"] / sums["buyers"]
        spread = sums["orders_squared"] / sums["buyers"] - average**2 - average  # beyond what chance alone explains
        shape = average**2 / max(spread, 1e-6 * average)
        overall = sums["paid"] / sums["orders"]
        noise = sums["within"] / max(sums["orders"] - sums["buyers"], 1)
        own = (sums["between"] - sums["orders"] * overall**2 - noise * sums["buyers"]) / sums["orders"]
        pull = noise / max(own, 1e-6 * noise) if noise > 0 else 0.0
        history *= 1 + shape / average  # the prior counts as further time with average buying
    expected_orders = (n + shape) / history * days
    expected_value = (F.col("paid") + pull * overall) / (n + pull)
    return buyers.select(
        "customer_id",
        expected_orders.alias("expected_orders"),
        expected_value.alias("expected_order_value"),
        (expected_orders * expected_value).alias("expected_revenue"),
    )
