"""Normalisers, row tests and version choice, on rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercata.functions import columns as C
from mercata.operators.conform import first_failed_column, latest_per_key, standardise, validate
from mercata.plans import commerce as K
from mercata.plans.silver import Silver, conform_rows, silver_customers

from .conftest import Bronze, bronze_frame


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_boolean(spark):
    assert one_column(spark, [" YES ", "n", "t", "", None, "False", "1", "maybe"], C.spelled(C.FLAGS)) == [
        True, False, None, None, None, False, True, None,
    ]


def test_times_need_a_date(spark):
    got = one_column(spark, ["12:30", "T1:02:03", "2024-01-05 12:30:00", " 2024-01-05T01:02:03Z "], lambda c: C.timestamp(c).cast("string"))
    assert got == [None, None, "2024-01-05 12:30:00", "2024-01-05 01:02:03"]
    got = one_column(spark, ["2024-01-05 x", "2024-1-5", "2024-01-05 10:00:00", "2022-02-30"], lambda c: C.date(c).cast("string"))
    assert got == [None, "2024-01-05", "2024-01-05", None]


def test_money(spark):
    got = one_column(spark, ["1.005", "1e2", " 2.5 ", "1,000", "99999999999", "NaN", "48.2", "N/A"], C.money)
    assert got == [Decimal("1.01"), Decimal("100.00"), Decimal("2.50"), None, None, None, Decimal("48.20"), None]


def test_integer(spark):
    assert one_column(spark, ["3.7", "3.0", " 3 ", "+2", "1e0", "x", "2.0"], C.integer) == [3, 3, 3, 2, None, None, 2]


def test_date(spark):
    got = one_column(spark, ["2024-1-5", "2024", "2024-02-30", "01/05/2024", "2022-02-30"], C.date)
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 1), None, None, None]


def test_timestamp_zone_offset(spark):
    got = one_column(spark, ["2024-01-05T23:00:00-05:00", "2024-01-05 10:00:00", "2024-01-05T10:00:00Z", "garbage"], C.timestamp)
    assert got == [dt.datetime(2024, 1, 6, 4), dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 1, 5, 10), None]


def test_title_case(spark):
    got = one_column(spark, ["o'neira", "rio DE janeiro", " non-fiction ", "STEM"], C.title)
    assert got == ["O'neira", "Rio De Janeiro", "Non-fiction", "Stem"]


def test_id_pattern_rejects_trailing_newline(spark):
    got = one_column(spark, ["CUST000001", "CUST000001\n", "CUST12345"], lambda c: C.matches(c, K.CUSTOMER_ID))
    assert got == [True, False, False]


GOOD = {
    "customers": ("CUST000001", "a@x.test", "ana", "diaz", "US", "austin", "2023-01-01", "Standard", "true"),
    "products": ("PROD000001", "Kit", "Toys", "Stem", "Acme", "10.00", "6.00", "2023-01-01 00:00:00", "true"),
    "orders": ("ORD00000001", "CUST000001", "2024-03-01 10:00:00", "completed", "USD", "40", "3.2", "4.99", "48.19", "paypal"),
    "order_items": ("ITEM00000001", "ORD00000001", "PROD000001", "2", "10", "0", "20"),
    "payments": ("PAY00000001", "ORD00000001", "2024-03-01 10:00:00", "paypal", "paid", "48.19", "USD"),
    "shipments": ("SHP00000001", "ORD00000001", "2024-03-02 10:00:00", "2024-03-03 10:00:00", "delivered", "DHL", "US"),
}

# (entity, column, a failing value); a NULL in the same column must fail too unless noted.
FAILING = [
    ("customers", "customer_id", "CUST12345"),
    ("customers", "country", "ZZ"),
    ("customers", "signup_date", "2022-02-30"),
    ("customers", "customer_segment", "Gold"),
    ("products", "product_id", "PRD000001"),
    ("products", "category", "Garden"),
    ("products", "unit_price", "-1"),
    ("products", "cost", "4.49"),
    ("products", "cost", "0"),
    ("products", "cost", "7.51"),
    ("products", "created_at", "yesterday"),
    ("orders", "order_id", "ORD0001"),
    ("orders", "customer_id", "CUSTX"),
    ("orders", "order_timestamp", "05/04/2021"),
    ("orders", "order_status", "refunded"),
    ("orders", "currency", "EUR"),
    ("orders", "subtotal_amount", "-40"),
    ("orders", "tax_amount", "-3.2"),
    ("orders", "shipping_amount", "-4.99"),
    ("orders", "total_amount", "48.20"),
    ("orders", "payment_method", "cash"),
    ("order_items", "order_item_id", "ITEM1"),
    ("order_items", "order_id", "ORD1"),
    ("order_items", "product_id", "PROD1"),
    ("order_items", "quantity", "6"),
    ("order_items", "quantity", "0"),
    ("order_items", "unit_price", "0"),
    ("order_items", "discount_amount", "-1"),
    ("order_items", "line_total", "19.99"),
    ("payments", "payment_id", "PAY1"),
    ("payments", "order_id", "ORD1"),
    ("payments", "payment_timestamp", "2024-13-01 00:00:00"),
    ("payments", "payment_method", "cheque"),
    ("payments", "payment_status", "refunded"),
    ("payments", "payment_amount", "-1"),
    ("payments", "currency", "EUR"),
    ("shipments", "shipment_id", "SHP1"),
    ("shipments", "order_id", "ORD1"),
    ("shipments", "shipment_timestamp", "garbage"),
    ("shipments", "shipment_status", "lost"),
    ("shipments", "carrier", "fedex"),
    ("shipments", "shipping_country", "ZZ"),
    ("shipments", "delivery_timestamp", "2024-03-02 09:59:59"),
]


def _with(entity, column, value):
    cols = K.CONTRACTS[entity].columns
    row = list(GOOD[entity])
    row[cols.index(column)] = value
    return tuple(row)


def _failing_columns(spark, entity, rows):
    contract = K.CONTRACTS[entity]
    df = standardise(bronze_frame(spark, entity, rows), contract)
    return [r[0] for r in df.select(first_failed_column(contract)).collect()]


@pytest.mark.parametrize("entity", sorted(GOOD))
def test_good_rows_pass(spark, entity):
    assert _failing_columns(spark, entity, [GOOD[entity]]) == [None]


@pytest.mark.parametrize("entity,column,value", FAILING)
def test_failing_and_null_values(spark, entity, column, value):
    rows = [_with(entity, column, value)]
    nullable = K.CONTRACTS[entity].field(column).nullable or K.CONTRACTS[entity].field(column).test is None
    if not nullable and column != "delivery_timestamp":
        rows.append(_with(entity, column, None))
    failing = _failing_columns(spark, entity, rows)
    assert failing == [column] * len(rows)


def test_nullable_columns_accept_null(spark):
    assert _failing_columns(spark, "shipments", [_with("shipments", "delivery_timestamp", None)]) == [None]
    assert _failing_columns(spark, "shipments", [_with("shipments", "delivery_timestamp", "not a time")]) == [None]
    assert _failing_columns(spark, "customers", [_with("customers", "first_name", None)]) == [None]


def test_boundaries(spark):
    edges = [("ITEM00000001", "ORD00000001", "PROD000001", q, "10", "0", t) for q, t in (("1", "10"), ("5", "50"))]
    assert _failing_columns(spark, "order_items", edges) == [None, None]
    equal = _with("shipments", "delivery_timestamp", "2024-03-02 10:00:00")
    assert _failing_columns(spark, "shipments", [equal]) == [None]
    negative = ("ITEM00000001", "ORD00000001", "PROD000001", "1", "10.00", "12.00", "-2.00")
    assert _failing_columns(spark, "order_items", [negative]) == [None]
    assert _failing_columns(spark, "shipments", [_with("shipments", "carrier", " FedEx ")]) == [None]


def test_cost_band_exact_and_compat(spark):
    low_edge = ("PROD000001", "Kit", "Toys", "Stem", "Acme", "8.70", "3.91", "2023-01-01 00:00:00", "true")
    high_edge = ("PROD000002", "Kit", "Toys", "Stem", "Acme", "6.10", "4.58", "2023-01-01 00:00:00", "true")
    df = bronze_frame(spark, "products", [low_edge, high_edge])
    exact = sorted(r[0] for r in conform_rows(df, K.PRODUCTS).select("product_id").collect())
    compat = sorted(r[0] for r in conform_rows(df, K.PRODUCTS_COMPAT).select("product_id").collect())
    assert exact == ["PROD000002"]
    assert compat == ["PROD000001"]


def test_older_valid_version_beats_newer_invalid(spark):
    old = (GOOD["orders"], dt.datetime(2024, 1, 1), "s3a://x/orders_20240101_n000.csv")
    bad = (_with("orders", "currency", "EUR"), dt.datetime(2024, 2, 1), "s3a://x/orders_20240201_n000.csv")
    winners = conform_rows(bronze_frame(spark, "orders", [old, bad]), K.ORDERS).collect()
    assert len(winners) == 1 and winners[0].currency == "USD"


def test_winning_orphan_removes_key(spark):
    customers = [GOOD["customers"]]
    old = (GOOD["orders"], dt.datetime(2024, 1, 1), "s3a://x/o1.csv")
    orphan = (_with("orders", "customer_id", "CUST000999"), dt.datetime(2024, 2, 1), "s3a://x/o2.csv")
    s = Silver(Bronze(spark, {"customers": customers, "orders": [old, orphan]}))
    assert s.orders.count() == 0


def test_tied_versions_pick_same_winner_under_any_partitioning(spark):
    a = _with("customers", "first_name", "zed")
    b = _with("customers", "first_name", "amy")
    df = bronze_frame(spark, "customers", [a, b, b, a])
    picks = set()
    for n in (1, 3, 7):
        std = standardise(df.repartition(n), K.CUSTOMERS)
        picks.add(latest_per_key(validate(std, K.CUSTOMERS), "customer_id").first().first_name)
    assert picks == {"Zed"}


def test_latest_load_wins_and_source_breaks_ties(spark):
    v1 = (_with("customers", "city", "one"), dt.datetime(2024, 1, 1), "s3a://x/c_20240101_n000.csv")
    v2 = (_with("customers", "city", "two"), dt.datetime(2024, 1, 2), "s3a://x/c_20240102_n000.csv")
    v3 = (_with("customers", "city", "three"), dt.datetime(2024, 1, 2), "s3a://x/c_20240102_n001.csv")
    got = silver_customers(bronze_frame(spark, "customers", [v1, v3, v2])).first()
    assert got.city == "Three"


def test_one_customer_per_email_newest_then_lowest(spark):
    def cust(i, email, day):
        row = list(GOOD["customers"])
        row[0], row[1] = f"CUST00000{i}", email
        return (tuple(row), dt.datetime(2024, 1, day), f"s3a://x/c{day}.csv")

    df = bronze_frame(spark, "customers", [cust(1, "A@x.test", 1), cust(2, "a@x.test ", 2), cust(3, "a@x.test", 2)])
    assert [r.customer_id for r in silver_customers(df).collect()] == ["CUST000002"]


def test_compat_segment(spark):
    rows = [_with("customers", "customer_segment", s) for s in ("vip", "VIP", " premium ")]
    rows = [tuple([f"CUST00000{i}", f"{i}@x.test", *r[2:]]) for i, r in enumerate(rows, 1)]
    df = bronze_frame(spark, "customers", rows)
    default = sorted((r.customer_id, r.customer_segment) for r in silver_customers(df).collect())
    compat = sorted(r.customer_id for r in silver_customers(df, compat=True).collect())
    assert default == [("CUST000001", "VIP"), ("CUST000002", "VIP"), ("CUST000003", "Premium")]
    assert compat == ["CUST000003"]


def test_empty_input_keeps_schema(spark):
    s = Silver(Bronze(spark, {e: [] for e in K.ENTITIES}))
    for e in K.ENTITIES:
        df = s.table(e)
        assert df.count() == 0
        assert df.columns == K.CONTRACTS[e].output_columns
