"""A hand-computed case from landed text to marts.

The rows below are made up for the test; every expected value was worked out
by hand from the contracts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercata.plans import gold
from mercata.plans.silver import Silver

from .conftest import Bronze

CUSTOMERS = [
    ("CUST000001", "ana@example.com", "ana", "diaz", "us", "austin", "2023-01-01", "standard", "yes"),
    ("CUST000002", "bo@example.com", "bo", "li", "MX", "puebla", "2023-01-02", "VIP", "maybe"),
    ("CUST000003", "ANA@example.com", "ana", "ruiz", "US", "austin", "2023-01-03", "Premium", "0"),
]
PRODUCTS = [
    ("PROD000001", "Kit", "toys", "STEM", "Acme", "10", "5", "2023-01-01 00:00:00", "True"),
    ("PROD000002", "Lamp, tall", "Home", "Decor", "Acme", "20", "15", "2023-01-01 00:00:00", "False"),
    ("PROD000003", "Atlas", "Books", "Education", "Acme", "10", "7.51", "2023-01-01 00:00:00", "True"),
]
ORDERS = [
    ("ORD00000001", "CUST000001", "2024-03-01 10:00:00", "completed", "USD", "40", "3.2", "4.99", "48.19", "paypal"),
    ("ORD00000002", "cust000001", "2024-03-01 12:00:00", "Completed", "usd", "20", "1.6", "0", "21.6", "wallet"),
    ("ORD00000003", "CUST000002", "2024-03-02 09:00:00", "completed", "USD", "40", "6.4", "0", "46.4", "paypal"),
    ("ORD00000004", "CUST000001", "2024-03-01 13:00:00", "cancelled", "USD", "10", "0.8", "0", "10.8", "paypal"),
    ("ORD00000005", "CUST000003", "2024-03-01 15:00:00", "completed", "USD", "10", "0.8", "0", "10.8", "paypal"),
]
ORDER_ITEMS = [
    ("ITEM00000001", "ORD00000001", "PROD000001", "2", "10", "0", "20"),
    ("ITEM00000002", "ORD00000001", "PROD000002", "1", "20", "0", "20"),
    ("ITEM00000003", "ORD00000002", "PROD000001", "1", "10", "0", "10"),
    ("ITEM00000004", "ORD00000002", "PROD000003", "1", "10", "0", "10"),
    ("ITEM00000005", "ORD00000003", "PROD000002", "3", "20", "20", "40"),
    ("ITEM00000006", "ORD00000004", "PROD000001", "1", "10", "0", "10"),
]
PAYMENTS = [
    ("PAY00000001", "ORD00000001", "2024-03-01 10:00:00", "paypal", "failed", "48.19", "USD"),
    ("PAY00000002", "ORD00000001", "2024-03-01 11:00:00", "paypal", "paid", "48.19", "USD"),
    ("PAY00000003", "ORD00000004", "2024-03-01 14:00:00", "paypal", "pending", "10.8", "USD"),
    ("PAY00000004", "ORD00000002", "2024-03-01 11:59:59", "wallet", "paid", "21.6", "USD"),
]
SHIPMENTS = [
    ("SHP00000001", "ORD00000001", "2024-03-02 10:00:00", "2024-03-03 10:00:00", "delivered", "DHL", "US"),
    ("SHP00000002", "ORD00000002", "2024-03-02 12:00:00", "2024-03-07 12:00:00", "delayed", "DHL", "US"),
    ("SHP00000003", "ORD00000003", "2024-03-03 09:00:00", None, "shipped", "UPS", "MX"),
    ("SHP00000004", "ORD00000004", "2024-03-02 10:00:00", None, "shipped", "DHL", "US"),
]

RUN = dt.datetime(2024, 4, 2, 0, 0, 0)


@pytest.fixture(scope="module")
def golden(spark):
    bronze = Bronze(
        spark,
        {
            "customers": CUSTOMERS,
            "products": PRODUCTS,
            "orders": ORDERS,
            "order_items": ORDER_ITEMS,
            "payments": PAYMENTS,
            "shipments": SHIPMENTS,
        },
    )
    return Silver(bronze), Silver(bronze, compat=True)


def ids(df, key):
    return sorted(r[0] for r in df.select(key).collect())


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_silver_keys(golden):
    s, _ = golden
    assert ids(s.customers, "customer_id") == ["CUST000001", "CUST000002"]
    assert ids(s.products, "product_id") == ["PROD000001", "PROD000002"]
    assert ids(s.orders, "order_id") == [f"ORD0000000{i}" for i in (1, 2, 3, 4)]
    assert ids(s.order_items, "order_item_id") == [f"ITEM0000000{i}" for i in (1, 2, 5, 6)]
    assert ids(s.payments, "payment_id") == [f"PAY0000000{i}" for i in (1, 2, 3)]
    assert ids(s.shipments, "shipment_id") == [f"SHP0000000{i}" for i in (1, 2, 3)]


def test_silver_values(golden):
    s, _ = golden
    c = {r.customer_id: r for r in s.customers.collect()}
    assert (c["CUST000001"].first_name, c["CUST000001"].country, c["CUST000001"].customer_segment) == (
        "Ana",
        "US",
        "Standard",
    )
    assert c["CUST000001"].is_active is True and c["CUST000002"].is_active is None
    assert c["CUST000002"].customer_segment == "VIP"
    p = {r.product_id: r for r in s.products.collect()}
    assert (p["PROD000001"].category, p["PROD000001"].subcategory) == ("Toys", "Stem")
    assert p["PROD000002"].product_name == "Lamp, tall" and p["PROD000002"].cost == Decimal("15.00")
    o = {r.order_id: r for r in s.orders.collect()}
    assert (o["ORD00000002"].customer_id, o["ORD00000002"].order_status, o["ORD00000002"].currency) == (
        "CUST000001",
        "completed",
        "USD",
    )
    assert s.orders.columns[:3] == ["order_id", "customer_id", "order_timestamp"]


def test_marts(golden):
    s, _ = golden
    marts = gold.build_marts(s, RUN)
    d = dt.date
    assert rows(marts["daily_revenue"], ["order_date", "currency", "daily_revenue", "order_count", "avg_order_value"]) == [
        (d(2024, 3, 1), "USD", Decimal("69.79"), 2, Decimal("34.90")),
        (d(2024, 3, 2), "USD", Decimal("46.40"), 1, Decimal("46.40")),
    ]
    assert rows(marts["sales_by_country"], ["order_date", "country", "currency", "order_count", "gross_revenue", "avg_order_value"]) == [
        (d(2024, 3, 1), "US", "USD", 2, Decimal("69.79"), Decimal("34.90")),
        (d(2024, 3, 2), "MX", "USD", 1, Decimal("46.40"), Decimal("46.40")),
    ]
    top_cols = ["product_id", "product_name", "category", "subcategory", "brand", "currency", "units_sold", "product_revenue", "orders_count", "revenue_rank"]
    assert rows(marts["top_products"], top_cols) == [
        ("PROD000001", "Kit", "Toys", "Stem", "Acme", "USD", 2, Decimal("20.00"), 1, 2),
        ("PROD000002", "Lamp, tall", "Home", "Decor", "Acme", "USD", 4, Decimal("60.00"), 2, 1),
    ]
    cr_cols = ["customer_id", "email", "first_name", "last_name", "country", "customer_segment", "is_active", "currency", "completed_orders", "lifetime_revenue", "avg_order_value", "last_order_timestamp"]
    assert rows(marts["customer_revenue"], cr_cols) == [
        ("CUST000001", "ana@example.com", "Ana", "Diaz", "US", "Standard", True, "USD", 2, Decimal("69.79"), Decimal("34.90"), dt.datetime(2024, 3, 1, 12)),
        ("CUST000002", "bo@example.com", "Bo", "Li", "MX", "VIP", None, "USD", 1, Decimal("46.40"), Decimal("46.40"), dt.datetime(2024, 3, 2, 9)),
    ]
    psr_cols = ["payment_date", "payment_method", "currency", "attempt_count", "success_count", "failed_count", "pending_count", "attempted_amount", "success_rate"]
    assert rows(marts["payment_success_rate"], psr_cols) == [
        (d(2024, 3, 1), "paypal", "USD", 3, 1, 1, 1, Decimal("107.18"), 0.3333),
    ]
    sds_cols = ["shipment_date", "shipping_country", "carrier", "shipment_count", "delivered_count", "in_transit_count", "delayed_count", "avg_delivery_hours", "delivery_rate"]
    assert rows(marts["shipment_delivery_summary"], sds_cols) == [
        (d(2024, 3, 2), "US", "DHL", 2, 1, 0, 1, 72.0, 0.5),
        (d(2024, 3, 3), "MX", "UPS", 1, 0, 1, 0, None, 0.0),
    ]
    for df in marts.values():
        assert df.columns[-1] == "_processed_timestamp"
        assert {r[0] for r in df.select("_processed_timestamp").collect()} == {RUN}


def test_mart_types(golden):
    s, _ = golden
    marts = gold.build_marts(s, RUN)
    dtypes = dict(marts["daily_revenue"].dtypes)
    assert dtypes["daily_revenue"] == "decimal(24,2)" and dtypes["avg_order_value"] == "decimal(14,2)"
    assert dict(marts["top_products"].dtypes)["revenue_rank"] == "int"
    assert dict(marts["payment_success_rate"].dtypes)["success_rate"] == "double"


def test_compat_drops_vip(golden):
    _, c = golden
    assert ids(c.customers, "customer_id") == ["CUST000001"]
    assert ids(c.orders, "order_id") == ["ORD00000001", "ORD00000002", "ORD00000004"]
    assert ids(c.order_items, "order_item_id") == ["ITEM00000001", "ITEM00000002", "ITEM00000006"]
    assert ids(c.shipments, "shipment_id") == ["SHP00000001", "SHP00000002"]
    top = gold.top_products(c.order_items, c.orders, c.products)
    assert rows(top, ["product_id", "product_revenue", "revenue_rank"]) == [
        ("PROD000001", Decimal("20.00"), 1),
        ("PROD000002", Decimal("20.00"), 1),
    ]
