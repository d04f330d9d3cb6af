"""What happens over time to parcels and to customers: deliveries still waited for, and the order in which customers discover categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.operators.baskets import frequent_sequences
from mercata.operators.survival import kaplan_meier
from mercata.plans import commerce as K
from mercata.plans.gold import completed


def delivery_time_survival(shipments: DataFrame) -> DataFrame:
    """Per carrier, the share of parcels still undelivered after each number of hours, parcels under way included.

    A parcel under way has waited from shipping to the latest event of all
    shipments. Shipments called delivered without a delivery time say nothing
    about either and are left out.
    """
    known = shipments.filter((F.col("shipment_status") != "delivered") | F.col("delivery_timestamp").isNotNull())
    latest = known.agg(F.max(F.greatest("shipment_timestamp", "delivery_timestamp"))).first()[0]
    end = F.coalesce("delivery_timestamp", F.lit(latest).cast("timestamp"))
    waited = F.floor((F.unix_micros(end) - F.unix_micros("shipment_timestamp")) / F.lit(3_600_000_000)).cast("bigint")
    cases = known.select("carrier", waited.alias("hours"), F.col("delivery_timestamp").isNotNull().alias("delivered"))
    return kaplan_meier(cases, "carrier", "hours", "delivered").select(
        "carrier", "hours", "at_risk", F.col("events").alias("delivered"), F.col("share").alias("undelivered_share")
    )


def category_paths(order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """(customer_id, sequence): the categories each customer bought from, in steps by first purchase."""
    lines = order_items.select("order_id", "product_id").join(
        completed(orders).select("order_id", "customer_id", "order_timestamp"), "order_id"
    )
    # Lines are combined per product before categories are looked up.
    first = lines.groupBy("customer_id", "product_id").agg(F.min("order_timestamp").alias("at"))
    steps = (
        first.join(products.select("product_id", "category"), "product_id")
        .groupBy("customer_id", "category")
        .agg(F.min("at").alias("at"))
        .groupBy("customer_id", "at")
        .agg(F.collect_list("category").alias("step"))
    )
    listed = steps.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("at", "step"))).alias("steps"))
    return listed.select("customer_id", F.col("steps.step").alias("sequence"))


def purchase_sequences(order_items: DataFrame, orders: DataFrame, products: DataFrame, min_support: str = "0.1") -> DataFrame:
    """Typical orders in which customers start buying from categories, with the number of customers who do."""
    paths = category_paths(order_items, orders, products)
    found = frequent_sequences(paths, min_support, longest=len(K.CATEGORIES))
    return found.select("sequence", "length", F.col("count").alias("customer_count"), "support")
