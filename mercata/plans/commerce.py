"""The commerce contracts: six entities, and two variants that keep the legacy conform rules.

Allowed values below are the commerce domain's fixed vocabularies.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from mercata.functions import columns as C
from mercata.plans.contracts import EntityContract, Field

# Allowed values of the commerce model.
COUNTRIES = ("US", "CA", "MX", "CO", "ES", "BR", "AR", "CL")
SEGMENTS = ("Standard", "Premium", "VIP")
CATEGORIES = ("Electronics", "Home", "Fashion", "Sports", "Beauty", "Books", "Toys")
ORDER_STATUSES = ("completed", "pending", "cancelled")
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "bank_transfer", "wallet")
PAYMENT_STATUSES = ("paid", "pending", "failed")
SHIPMENT_STATUSES = ("shipped", "delivered", "delayed")
CARRIERS = ("DHL", "FedEx", "UPS", "USPS", "Servientrega", "Correos")
CURRENCY = "USD"

# Id shapes: prefix and digit count.
CUSTOMER_ID = C.id_pattern("CUST", 6)
PRODUCT_ID = C.id_pattern("PROD", 6)
ORDER_ID = C.id_pattern("ORD", 8)
ORDER_ITEM_ID = C.id_pattern("ITEM", 8)
PAYMENT_ID = C.id_pattern("PAY", 8)
SHIPMENT_ID = C.id_pattern("SHP", 8)

# Cost must lie within this share of the list price, bounds rounded to cents.
COST_BAND = ("0.45", "0.75")


def col(name: str):
    return F.col(name)


def _segment(c):
    """One of the segments as it is spelled in the lake; other text is title-cased and fails the row test."""
    return F.coalesce(C.spelled({s.lower(): s for s in SEGMENTS})(c), C.title(c))


def _cost_band_exact():
    price, cost = col("unit_price"), col("cost")
    low = F.round(price * F.lit(COST_BAND[0]).cast("decimal(2,2)"), 2)
    high = F.round(price * F.lit(COST_BAND[1]).cast("decimal(2,2)"), 2)
    return (cost > 0) & (cost <= price) & (cost >= low) & (cost <= high)


def _cost_band_float():
    """The band under the legacy rules: binary doubles, rounded to 2 places."""
    price, cost = col("unit_price").cast("double"), col("cost")
    low = F.round(price * F.lit(float(COST_BAND[0])), 2)
    high = F.round(price * F.lit(float(COST_BAND[1])), 2)
    c = cost.cast("double")
    return (cost > 0) & (cost <= col("unit_price")) & (c >= low) & (c <= high)


CUSTOMERS = EntityContract(
    entity="customers",
    key="customer_id",
    fields=(
        Field("customer_id", "string", C.upper, lambda: C.matches(col("customer_id"), CUSTOMER_ID)),
        Field("email", "string", C.lower, lambda: col("email").isNotNull()),
        Field("first_name", "string", C.title),
        Field("last_name", "string", C.title),
        Field("country", "string", C.upper, lambda: col("country").isin(*COUNTRIES)),
        Field("city", "string", C.title),
        Field("signup_date", "date", C.date, lambda: col("signup_date").isNotNull()),
        Field("customer_segment", "string", _segment, lambda: col("customer_segment").isin(*SEGMENTS)),
        Field("is_active", "boolean", C.spelled(C.FLAGS)),
    ),
)

#: Customers under the legacy rules: the segment is only title-cased, so
#: ``VIP`` becomes ``Vip`` and fails the allow-list, dropping every VIP customer.
CUSTOMERS_COMPAT = CUSTOMERS.with_field(
    "customer_segment",
    normalise=C.title,
    test=lambda: col("customer_segment").isin("Standard", "Premium"),
)

PRODUCTS = EntityContract(
    entity="products",
    key="product_id",
    fields=(
        Field("product_id", "string", C.upper, lambda: C.matches(col("product_id"), PRODUCT_ID)),
        Field("product_name", "string", C.trimmed, lambda: col("product_name").isNotNull()),
        Field("category", "string", C.title, lambda: col("category").isin(*CATEGORIES)),
        Field("subcategory", "string", C.title),
        Field("brand", "string", C.trimmed),
        Field("unit_price", "decimal(12,2)", C.money, lambda: col("unit_price") > 0),
        Field("cost", "decimal(12,2)", C.money, _cost_band_exact),
        Field("created_at", "timestamp", C.timestamp, lambda: col("created_at").isNotNull()),
        Field("is_active", "boolean", C.spelled(C.FLAGS)),
    ),
)

#: Products under the legacy rules, with the cost band computed in floating point.
PRODUCTS_COMPAT = PRODUCTS.with_field("cost", test=_cost_band_float)

ORDERS = EntityContract(
    entity="orders",
    key="order_id",
    parents=("customers",),
    fields=(
        Field("order_id", "string", C.upper, lambda: C.matches(col("order_id"), ORDER_ID)),
        Field("customer_id", "string", C.upper, lambda: C.matches(col("customer_id"), CUSTOMER_ID)),
        Field("order_timestamp", "timestamp", C.timestamp, lambda: col("order_timestamp").isNotNull()),
        Field("order_status", "string", C.lower, lambda: col("order_status").isin(*ORDER_STATUSES)),
        Field("currency", "string", C.upper, lambda: col("currency") == CURRENCY),
        Field("subtotal_amount", "decimal(12,2)", C.money, lambda: col("subtotal_amount") >= 0),
        Field("tax_amount", "decimal(12,2)", C.money, lambda: col("tax_amount") >= 0),
        Field("shipping_amount", "decimal(12,2)", C.money, lambda: col("shipping_amount") >= 0),
        Field(
            "total_amount",
            "decimal(12,2)",
            C.money,
            lambda: col("total_amount")
            == col("subtotal_amount") + col("tax_amount") + col("shipping_amount"),
        ),
        Field("payment_method", "string", C.lower, lambda: col("payment_method").isin(*PAYMENT_METHODS)),
    ),
)

ORDER_ITEMS = EntityContract(
    entity="order_items",
    key="order_item_id",
    parents=("orders", "products"),
    fields=(
        Field("order_item_id", "string", C.upper, lambda: C.matches(col("order_item_id"), ORDER_ITEM_ID)),
        Field("order_id", "string", C.upper, lambda: C.matches(col("order_id"), ORDER_ID)),
        Field("product_id", "string", C.upper, lambda: C.matches(col("product_id"), PRODUCT_ID)),
        Field("quantity", "int", C.integer, lambda: col("quantity").between(1, 5)),
        Field("unit_price", "decimal(12,2)", C.money, lambda: col("unit_price") > 0),
        Field("discount_amount", "decimal(12,2)", C.money, lambda: col("discount_amount") >= 0),
        Field(
            "line_total",
            "decimal(12,2)",
            C.money,
            lambda: col("line_total")
            == F.round(col("quantity") * col("unit_price") - col("discount_amount"), 2),
        ),
    ),
)

PAYMENTS = EntityContract(
    entity="payments",
    key="payment_id",
    parents=("orders",),
    fields=(
        Field("payment_id", "string", C.upper, lambda: C.matches(col("payment_id"), PAYMENT_ID)),
        Field("order_id", "string", C.upper, lambda: C.matches(col("order_id"), ORDER_ID)),
        Field("payment_timestamp", "timestamp", C.timestamp, lambda: col("payment_timestamp").isNotNull()),
        Field("payment_method", "string", C.lower, lambda: col("payment_method").isin(*PAYMENT_METHODS)),
        Field("payment_status", "string", C.lower, lambda: col("payment_status").isin(*PAYMENT_STATUSES)),
        Field("payment_amount", "decimal(12,2)", C.money, lambda: col("payment_amount") >= 0),
        Field("currency", "string", C.upper, lambda: col("currency") == CURRENCY),
    ),
)

SHIPMENTS = EntityContract(
    entity="shipments",
    key="shipment_id",
    parents=("orders",),
    fields=(
        Field("shipment_id", "string", C.upper, lambda: C.matches(col("shipment_id"), SHIPMENT_ID)),
        Field("order_id", "string", C.upper, lambda: C.matches(col("order_id"), ORDER_ID)),
        Field("shipment_timestamp", "timestamp", C.timestamp, lambda: col("shipment_timestamp").isNotNull()),
        Field(
            "delivery_timestamp",
            "timestamp",
            C.timestamp,
            lambda: col("delivery_timestamp").isNull() | (col("delivery_timestamp") >= col("shipment_timestamp")),
            nullable=True,
        ),
        Field("shipment_status", "string", C.lower, lambda: col("shipment_status").isin(*SHIPMENT_STATUSES)),
        Field("carrier", "string", C.trimmed, lambda: col("carrier").isin(*CARRIERS)),
        Field("shipping_country", "string", C.upper, lambda: col("shipping_country").isin(*COUNTRIES)),
    ),
)

CONTRACTS = {
    c.entity: c for c in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, SHIPMENTS)
}

#: Entities in dependency order: parents before children.
ENTITIES = ("customers", "products", "orders", "order_items", "payments", "shipments")
