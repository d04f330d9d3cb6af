"""Silver: bronze conformed by the commerce contracts.

Each builder is ``bronze DataFrame(s) -> silver DataFrame`` and composes the
generic conform operators in the order that defines the result: standardise,
validate, keep the latest valid version per key, then require parents. An
older valid version therefore beats a newer invalid one, while a winning
orphan removes its key entirely.

``Silver`` wires the builders together lazily for one bronze source, so a job
asks for ``silver.orders`` and gets one Catalyst plan from bronze onwards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.operators.conform import (
    computed_once,
    latest_per_key,
    newest_then_lowest,
    reconcile_totals,
    require_parent,
    standardise,
    validate,
)
from mercata.plans import commerce as K
from mercata.plans.contracts import EntityContract
from mercata.session import materialize


def conform_rows(bronze: DataFrame, contract: EntityContract) -> DataFrame:
    """Standardise and validate, then keep the latest valid version of each key."""
    return latest_per_key(validate(computed_once(standardise(bronze, contract)), contract), contract.key)


def one_per_email(winners: DataFrame) -> DataFrame:
    """Of the customers that share an email, the one loaded last, then the one with the lowest id."""
    return newest_then_lowest(winners, "email", "_ingestion_timestamp", "customer_id")


def with_customer(winners: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of known customers."""
    return require_parent(winners, customers.select("customer_id"), "customer_id")


def reconciled_lines(winners: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of known orders and products whose totals add up to the order's subtotal."""
    known = require_parent(
        require_parent(winners, orders.select("order_id"), "order_id"),
        products.select("product_id"),
        "product_id",
    )
    return reconcile_totals(known, orders)


def _not_before_order(time_col: str):
    return lambda c, p: c(time_col) >= p("order_timestamp")


def after_order(winners: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments of known orders made at or after the order."""
    heads = orders.select("order_id", "order_timestamp")
    return require_parent(winners, heads, "order_id", _not_before_order("payment_timestamp"))


def of_live_order(winners: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipments of known orders that were not cancelled, sent at or after ordering."""
    live = orders.filter(F.col("order_status") != "cancelled").select("order_id", "order_timestamp")
    return require_parent(winners, live, "order_id", _not_before_order("shipment_timestamp"))


def silver_customers(bronze: DataFrame, compat: bool = False) -> DataFrame:
    """Valid customers, one per id, then one per email (newest load, then lowest id)."""
    return one_per_email(conform_rows(bronze, K.CUSTOMERS_COMPAT if compat else K.CUSTOMERS))


def silver_products(bronze: DataFrame, compat: bool = False) -> DataFrame:
    """Valid catalog rows with price and cost in band, one per product id."""
    return conform_rows(bronze, K.PRODUCTS_COMPAT if compat else K.PRODUCTS)


def silver_orders(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid order headers of known customers, one per order id."""
    return with_customer(conform_rows(bronze, K.ORDERS), customers)


def silver_order_items(bronze: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Valid lines of known orders and products whose totals reconcile with the subtotal."""
    return reconciled_lines(conform_rows(bronze, K.ORDER_ITEMS), orders, products)


def silver_payments(bronze: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid payment attempts of known orders made at or after the order."""
    return after_order(conform_rows(bronze, K.PAYMENTS), orders)


def silver_shipments(bronze: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid shipments of known, non-cancelled orders, sent at or after ordering."""
    return of_live_order(conform_rows(bronze, K.SHIPMENTS), orders)


class Silver:
    """The silver tables of one bronze source, built lazily and on demand.

    ``bronze`` maps an entity name to its bronze DataFrame. With
    ``compat=True`` customers and products follow the legacy rules
    (no VIP customers, floating-point cost band), and every child follows.

    With ``materialize=True`` each table is written once as Parquet below the
    folder named by ``spark.checkpoint.dir`` the first time it is built, so
    jobs that use several silver tables compute every table once and read
    parents from stored files, as they would from a stored silver layer.
    """

    def __init__(self, bronze: Callable[[str], DataFrame], compat: bool = False, materialize: bool = False):
        self._bronze = bronze
        self.compat = compat
        self.materialize = materialize

    def _keep(self, df: DataFrame, entity: str) -> DataFrame:
        if not self.materialize:
            return df
        return materialize(df, f"silver-{entity}")

    def bronze(self, entity: str) -> DataFrame:
        return self._bronze(entity)

    def winners(self, entity: str) -> DataFrame:
        """The latest valid version of each key, before emails and parents are looked at."""
        legacy = {"customers": K.CUSTOMERS_COMPAT, "products": K.PRODUCTS_COMPAT} if self.compat else {}
        return conform_rows(self.bronze(entity), legacy.get(entity, K.CONTRACTS[entity]))

    @cached_property
    def customers(self) -> DataFrame:
        return self._keep(one_per_email(self.winners("customers")), "customers")

    @cached_property
    def products(self) -> DataFrame:
        return self._keep(self.winners("products"), "products")

    @cached_property
    def orders(self) -> DataFrame:
        return self._keep(with_customer(self.winners("orders"), self.customers), "orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self._keep(reconciled_lines(self.winners("order_items"), self.orders, self.products), "order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self._keep(after_order(self.winners("payments"), self.orders), "payments")

    @cached_property
    def shipments(self) -> DataFrame:
        return self._keep(of_live_order(self.winners("shipments"), self.orders), "shipments")

    def table(self, entity: str) -> DataFrame:
        if entity not in K.ENTITIES:
            raise ValueError(f"unknown entity {entity!r}")
        return getattr(self, entity)


# Reference statements of silver customers and orders in plain SQL over tables
# named bronze_customers and bronze_orders (DuckDB dialect), used to test the
# plans above. Text is trimmed of spaces; title case lower-cases and then
# capitalises each space-separated word; a bare year or year-month is the first
# day; times with an explicit zone are converted to UTC.


def _sql_title(c: str) -> str:
    return f"array_to_string(list_transform(string_split(lower(trim({c})), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


def _sql_date(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}') THEN make_date(CAST({t} AS INTEGER), 1, 1) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}') THEN TRY_CAST({t} || '-1' AS DATE) "
        f"ELSE TRY_CAST({t} AS DATE) END"
    )


def _sql_timestamp(c: str) -> str:
    t = f"trim({c})"
    zoned = r"[T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\s*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
    return (
        f"CASE WHEN regexp_matches({t}, '{zoned}') THEN timezone('UTC', TRY_CAST({t} AS TIMESTAMPTZ)) "
        f"ELSE TRY_CAST({t} AS TIMESTAMP) END"
    )


def _sql_in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def latest_sql(table: str, key: str, rest: list[str]) -> str:
    order = ", ".join(["_ingestion_timestamp DESC", "_source_file DESC"] + [f"{c} DESC NULLS LAST" for c in rest])
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM {table}) WHERE rn = 1"
    )


_SQL_BOOL = (
    "CASE WHEN lower(trim(is_active)) IN ('true', '1', 'yes', 'y') THEN true "
    "WHEN lower(trim(is_active)) IN ('false', '0', 'no', 'n') THEN false END"
)

SILVER_CUSTOMERS_CTES = f"""
customers_std AS (
  SELECT upper(trim(customer_id)) AS customer_id, lower(trim(email)) AS email,
         {_sql_title('first_name')} AS first_name, {_sql_title('last_name')} AS last_name,
         upper(trim(country)) AS country, {_sql_title('city')} AS city,
         {_sql_date('signup_date')} AS signup_date,
         CASE WHEN lower(trim(customer_segment)) = 'vip' THEN 'VIP' ELSE {_sql_title('customer_segment')} END
           AS customer_segment,
         {_SQL_BOOL} AS is_active, _ingestion_timestamp, _source_file
  FROM bronze_customers
), customers_valid AS (
  SELECT * FROM customers_std
  WHERE regexp_full_match(customer_id, '{K.CUSTOMER_ID}') AND email IS NOT NULL AND signup_date IS NOT NULL
    AND country IN {_sql_in(K.COUNTRIES)} AND customer_segment IN {_sql_in(K.SEGMENTS)}
), customers_per_id AS (
  {latest_sql('customers_valid', 'customer_id', K.CUSTOMERS.columns[1:])}
), silver_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY _ingestion_timestamp DESC, customer_id) AS rn
    FROM customers_per_id) WHERE rn = 1
)"""

_MONEY = ("subtotal_amount", "tax_amount", "shipping_amount", "total_amount")

SILVER_ORDERS_CTES = SILVER_CUSTOMERS_CTES + f""", orders_std AS (
  SELECT upper(trim(order_id)) AS order_id, upper(trim(customer_id)) AS customer_id,
         {_sql_timestamp('order_timestamp')} AS order_timestamp, lower(trim(order_status)) AS order_status,
         upper(trim(currency)) AS currency,
         {', '.join(f"TRY_CAST(trim({c}) AS DECIMAL(12,2)) AS {c}" for c in _MONEY)},
         lower(trim(payment_method)) AS payment_method, _ingestion_timestamp, _source_file
  FROM bronze_orders
), orders_valid AS (
  SELECT * FROM orders_std
  WHERE regexp_full_match(order_id, '{K.ORDER_ID}') AND regexp_full_match(customer_id, '{K.CUSTOMER_ID}')
    AND order_timestamp IS NOT NULL AND order_status IN {_sql_in(K.ORDER_STATUSES)} AND currency = 'USD'
    AND subtotal_amount >= 0 AND tax_amount >= 0 AND shipping_amount >= 0
    AND payment_method IN {_sql_in(K.PAYMENT_METHODS)}
    AND total_amount = subtotal_amount + tax_amount + shipping_amount
), orders_per_id AS (
  {latest_sql('orders_valid', 'order_id', K.ORDERS.columns[1:])}
), silver_orders AS (
  SELECT * FROM orders_per_id WHERE customer_id IN (SELECT customer_id FROM silver_customers)
)"""

SILVER_CUSTOMERS_SQL = f"WITH {SILVER_CUSTOMERS_CTES}\nSELECT * FROM silver_customers"
SILVER_ORDERS_SQL = f"WITH {SILVER_ORDERS_CTES}\nSELECT * FROM silver_orders"


def _sql_integer(c: str) -> str:
    t = f"regexp_replace(trim({c}), '\\.[0-9]*$', '')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _sql_money(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DECIMAL(12,2))"


SILVER_PRODUCTS_CTES = f"""
products_std AS (
  SELECT upper(trim(product_id)) AS product_id, trim(product_name) AS product_name,
         {_sql_title('category')} AS category, {_sql_title('subcategory')} AS subcategory, trim(brand) AS brand,
         {_sql_money('unit_price')} AS unit_price, {_sql_money('cost')} AS cost,
         {_sql_timestamp('created_at')} AS created_at, {_SQL_BOOL} AS is_active, _ingestion_timestamp, _source_file
  FROM bronze_products
), products_valid AS (
  SELECT * FROM products_std
  WHERE regexp_full_match(product_id, '{K.PRODUCT_ID}') AND product_name IS NOT NULL AND created_at IS NOT NULL
    AND category IN {_sql_in(K.CATEGORIES)} AND unit_price > 0 AND cost > 0 AND cost <= unit_price
    AND cost >= round(unit_price * {K.COST_BAND[0]}, 2) AND cost <= round(unit_price * {K.COST_BAND[1]}, 2)
), silver_products AS (
  {latest_sql('products_valid', 'product_id', K.PRODUCTS.columns[1:])}
)"""

SILVER_ALL_CTES = SILVER_ORDERS_CTES + "," + SILVER_PRODUCTS_CTES + f""", items_std AS (
  SELECT upper(trim(order_item_id)) AS order_item_id, upper(trim(order_id)) AS order_id,
         upper(trim(product_id)) AS product_id, {_sql_integer('quantity')} AS quantity,
         {_sql_money('unit_price')} AS unit_price, {_sql_money('discount_amount')} AS discount_amount,
         {_sql_money('line_total')} AS line_total, _ingestion_timestamp, _source_file
  FROM bronze_order_items
), items_valid AS (
  SELECT * FROM items_std
  WHERE regexp_full_match(order_item_id, '{K.ORDER_ITEM_ID}') AND regexp_full_match(order_id, '{K.ORDER_ID}')
    AND regexp_full_match(product_id, '{K.PRODUCT_ID}') AND quantity BETWEEN 1 AND 5 AND unit_price > 0
    AND discount_amount >= 0 AND line_total = round(quantity * unit_price - discount_amount, 2)
), items_known AS (
  SELECT * FROM ({latest_sql('items_valid', 'order_item_id', K.ORDER_ITEMS.columns[1:])})
  WHERE order_id IN (SELECT order_id FROM silver_orders) AND product_id IN (SELECT product_id FROM silver_products)
), silver_order_items AS (
  SELECT i.* FROM items_known i
  WHERE i.order_id IN (
    SELECT k.order_id FROM items_known k JOIN silver_orders o USING (order_id)
    GROUP BY k.order_id, o.subtotal_amount HAVING sum(k.line_total) = o.subtotal_amount)
), payments_std AS (
  SELECT upper(trim(payment_id)) AS payment_id, upper(trim(order_id)) AS order_id,
         {_sql_timestamp('payment_timestamp')} AS payment_timestamp, lower(trim(payment_method)) AS payment_method,
         lower(trim(payment_status)) AS payment_status, {_sql_money('payment_amount')} AS payment_amount,
         upper(trim(currency)) AS currency, _ingestion_timestamp, _source_file
  FROM bronze_payments
), payments_valid AS (
  SELECT * FROM payments_std
  WHERE regexp_full_match(payment_id, '{K.PAYMENT_ID}') AND regexp_full_match(order_id, '{K.ORDER_ID}')
    AND payment_timestamp IS NOT NULL AND payment_method IN {_sql_in(K.PAYMENT_METHODS)}
    AND payment_status IN {_sql_in(K.PAYMENT_STATUSES)} AND payment_amount >= 0 AND currency = 'USD'
), silver_payments AS (
  SELECT p.* FROM ({latest_sql('payments_valid', 'payment_id', K.PAYMENTS.columns[1:])}) p
  WHERE EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = p.order_id AND p.payment_timestamp >= o.order_timestamp)
), shipments_std AS (
  SELECT upper(trim(shipment_id)) AS shipment_id, upper(trim(order_id)) AS order_id,
         {_sql_timestamp('shipment_timestamp')} AS shipment_timestamp,
         {_sql_timestamp('delivery_timestamp')} AS delivery_timestamp, lower(trim(shipment_status)) AS shipment_status,
         trim(carrier) AS carrier, upper(trim(shipping_country)) AS shipping_country, _ingestion_timestamp, _source_file
  FROM bronze_shipments
), shipments_valid AS (
  SELECT * FROM shipments_std
  WHERE regexp_full_match(shipment_id, '{K.SHIPMENT_ID}') AND regexp_full_match(order_id, '{K.ORDER_ID}')
    AND shipment_timestamp IS NOT NULL AND shipment_status IN {_sql_in(K.SHIPMENT_STATUSES)}
    AND carrier IN {_sql_in(K.CARRIERS)} AND shipping_country IN {_sql_in(K.COUNTRIES)}
    AND (delivery_timestamp IS NULL OR delivery_timestamp >= shipment_timestamp)
), silver_shipments AS (
  SELECT s.* FROM ({latest_sql('shipments_valid', 'shipment_id', K.SHIPMENTS.columns[1:])}) s
  WHERE EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = s.order_id AND o.order_status <> 'cancelled'
                AND o.order_timestamp <= s.shipment_timestamp)
)"""

SILVER_PRODUCTS_SQL = f"WITH {SILVER_PRODUCTS_CTES}\nSELECT * FROM silver_products"
SILVER_ORDER_ITEMS_SQL = f"WITH {SILVER_ALL_CTES}\nSELECT * FROM silver_order_items"
SILVER_PAYMENTS_SQL = f"WITH {SILVER_ALL_CTES}\nSELECT * FROM silver_payments"
SILVER_SHIPMENTS_SQL = f"WITH {SILVER_ALL_CTES}\nSELECT * FROM silver_shipments"
