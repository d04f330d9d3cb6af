"""Gold: the six marts, each one grouping over silver.

Every mart ends with ``_processed_timestamp``: the run time, one value for all
rows (``current_timestamp()`` is fixed per query, or pass ``run_time``).
Output types are fixed by casts so they do not drift with expression typing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions import columns as C
from mercata.plans import silver as silver_sql

MART_NAMES = (
    "daily_revenue",
    "sales_by_country",
    "top_products",
    "customer_revenue",
    "payment_success_rate",
    "shipment_delivery_summary",
)


def processed_at(run_time: dt.datetime | None = None) -> Column:
    ts = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    return ts.alias("_processed_timestamp")


def completed(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_status") == "completed")


def daily_revenue(orders: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Completed-order revenue, order count and mean order value per day and currency.

    ``order_id`` is unique in silver, so the distinct order count is a plain
    count and needs no second shuffle.
    """
    return (
        completed(orders)
        .groupBy(C.utc_date("order_timestamp").alias("order_date"), "currency")
        .agg(
            C.money_sum("total_amount").alias("daily_revenue"),
            F.count("order_id").alias("order_count"),
            C.mean_money("total_amount").alias("avg_order_value"),
        )
        .select("*", processed_at(run_time))
    )


def sales_by_country(
    orders: DataFrame, customers: DataFrame, run_time: dt.datetime | None = None
) -> DataFrame:
    """Completed orders per day, customer country and currency."""
    return (
        completed(orders)
        .select("order_id", "customer_id", "order_timestamp", "currency", "total_amount")
        .join(customers.select("customer_id", "country"), "customer_id")
        .groupBy(C.utc_date("order_timestamp").alias("order_date"), "country", "currency")
        .agg(
            F.count("order_id").alias("order_count"),
            C.money_sum("total_amount").alias("gross_revenue"),
            C.mean_money("total_amount").alias("avg_order_value"),
        )
        .select("*", processed_at(run_time))
    )


def product_sales(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (product_id, currency): units, revenue and distinct orders over completed orders.

    Aggregated before the product attributes are attached, so the join sees one
    row per product rather than one per line.
    """
    lines = order_items.select("order_id", "product_id", "quantity", "line_total").join(
        completed(orders).select("order_id", "currency"), "order_id"
    )
    return lines.groupBy("product_id", "currency").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        C.money_sum("line_total").alias("product_revenue"),
        F.count_distinct("order_id").alias("orders_count"),
    )


def best_products(sales: DataFrame, products: DataFrame, n: int = 100, run_time: dt.datetime | None = None) -> DataFrame:
    """Product totals with their attributes, ranked by revenue, keeping the best ``n`` dense ranks.

    The global rank is computed with a rank filter that Spark turns into a
    per-partition group limit before the single-partition exchange, so only
    the candidate rows meet in one task.
    """
    attrs = products.select("product_id", "product_name", "category", "subcategory", "brand")
    ranked = sales.join(attrs, "product_id").withColumn(
        "revenue_rank",
        F.dense_rank().over(Window.orderBy(F.col("product_revenue").desc())),
    )
    return ranked.filter(F.col("revenue_rank") <= n).select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "currency",
        "units_sold",
        "product_revenue",
        "orders_count",
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
        processed_at(run_time),
    )


def top_products(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    n: int = 100,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Products of completed orders ranked by revenue, keeping the best ``n`` dense ranks."""
    return best_products(product_sales(order_items, orders), products, n, run_time)


def customer_totals(orders: DataFrame) -> DataFrame:
    """Per (customer_id, currency) totals over completed orders."""
    return (
        completed(orders)
        .groupBy("customer_id", "currency")
        .agg(
            F.count("order_id").alias("completed_orders"),
            C.money_sum("total_amount").alias("lifetime_revenue"),
            C.mean_money("total_amount").alias("avg_order_value"),
            F.max("order_timestamp").alias("last_order_timestamp"),
        )
    )


def customer_revenue(
    orders: DataFrame, customers: DataFrame, run_time: dt.datetime | None = None
) -> DataFrame:
    """Completed orders, lifetime revenue, mean order and last order per customer and currency.

    Orders are aggregated per customer first; customer attributes are joined
    to the (much smaller) result.
    """
    attrs = customers.select(
        "customer_id", "email", "first_name", "last_name", "country", "customer_segment", "is_active"
    )
    return customer_totals(orders).join(attrs, "customer_id").select(
        "customer_id",
        "email",
        "first_name",
        "last_name",
        "country",
        "customer_segment",
        "is_active",
        "currency",
        "completed_orders",
        "lifetime_revenue",
        "avg_order_value",
        "last_order_timestamp",
        processed_at(run_time),
    )


def payment_success_rate(payments: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Attempts by outcome, attempted amount and success rate per day, method and currency."""
    return (
        payments.groupBy(
            C.utc_date("payment_timestamp").alias("payment_date"), "payment_method", "currency"
        )
        .agg(
            F.count(F.lit(1)).alias("attempt_count"),
            C.status_count("payment_status", "paid").alias("success_count"),
            C.status_count("payment_status", "failed").alias("failed_count"),
            C.status_count("payment_status", "pending").alias("pending_count"),
            C.money_sum("payment_amount").alias("attempted_amount"),
        )
        .withColumn("success_rate", C.rate("success_count", "attempt_count"))
        .select("*", processed_at(run_time))
    )


def shipment_delivery_summary(shipments: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Shipments by status, mean delivery hours and delivery rate per day, country and carrier."""
    return (
        shipments.groupBy(
            C.utc_date("shipment_timestamp").alias("shipment_date"), "shipping_country", "carrier"
        )
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            C.status_count("shipment_status", "delivered").alias("delivered_count"),
            C.status_count("shipment_status", "shipped").alias("in_transit_count"),
            C.status_count("shipment_status", "delayed").alias("delayed_count"),
            F.round(
                F.avg(C.hours_between("shipment_timestamp", "delivery_timestamp")), 2
            ).alias("avg_delivery_hours"),
        )
        .withColumn("delivery_rate", C.rate("delivered_count", "shipment_count"))
        .select("*", processed_at(run_time))
    )


def build_marts(silver, run_time: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All six marts over a ``Silver`` (or any object with the six silver tables)."""
    return {
        "daily_revenue": daily_revenue(silver.orders, run_time),
        "sales_by_country": sales_by_country(silver.orders, silver.customers, run_time),
        "top_products": top_products(silver.order_items, silver.orders, silver.products, run_time=run_time),
        "customer_revenue": customer_revenue(silver.orders, silver.customers, run_time),
        "payment_success_rate": payment_success_rate(silver.payments, run_time),
        "shipment_delivery_summary": shipment_delivery_summary(silver.shipments, run_time),
    }


#: The key of each mart.
KEYS = {
    "daily_revenue": ("order_date", "currency"),
    "sales_by_country": ("order_date", "country", "currency"),
    "top_products": ("product_id", "currency"),
    "customer_revenue": ("customer_id", "currency"),
    "payment_success_rate": ("payment_date", "payment_method", "currency"),
    "shipment_delivery_summary": ("shipment_date", "shipping_country", "carrier"),
}

#: How each mart is ordered for a preview; a minus means descending.
PREVIEW_ORDER = {
    "daily_revenue": ("order_date", "currency"),
    "sales_by_country": ("order_date", "country", "currency"),
    "top_products": ("revenue_rank", "product_id", "currency"),
    "customer_revenue": ("-lifetime_revenue", "customer_id", "currency"),
    "payment_success_rate": ("-payment_date", "payment_method", "currency"),
    "shipment_delivery_summary": ("-shipment_date", "shipping_country", "carrier"),
}

#: What identifies a row of any mart; these columns lead where marts are laid side by side.
MART_KEYS = (
    "order_date", "payment_date", "shipment_date", "country", "shipping_country",
    "carrier", "payment_method", "currency", "product_id", "customer_id",
)


def stack_marts(marts: dict[str, DataFrame], *lead: str) -> DataFrame:
    """All marts as one table: ``mart``, the ``lead`` columns, keys, then measures; what a mart lacks is null."""
    named = [df.withColumn("mart", F.lit(name)) for name, df in marts.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    first, last = ("mart", *lead, *MART_KEYS), "_processed_timestamp"
    return rows.select(*first, *[c for c in rows.columns if c not in (*first, last)], last)


def mart_previews(marts: dict[str, DataFrame], rows: int = 10) -> DataFrame:
    """The first rows of each mart with their ``position``."""

    def preview(name: str) -> DataFrame:
        order = [F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in PREVIEW_ORDER[name]]
        # Only the rows shown are numbered.
        return marts[name].orderBy(*order).limit(rows).withColumn("position", F.row_number().over(Window.orderBy(*order)))

    return stack_marts({name: preview(name) for name in marts}, "position")


#: The daily revenue series as plain SQL (DuckDB dialect) over bronze_customers and
#: bronze_orders, used to test the plans above. The mean is rounded half-up to
#: 6 places and then to cents in integer arithmetic on cents.
DAILY_REVENUE_SERIES_SQL = f"""WITH {silver_sql.SILVER_ORDERS_CTES}, per_day AS (
  SELECT CAST(order_timestamp AS DATE) AS order_date, currency,
         sum(total_amount) AS s, CAST(sum(total_amount) * 100 AS HUGEINT) AS s_cents, count(*) AS n
  FROM silver_orders WHERE order_status = 'completed'
  GROUP BY CAST(order_timestamp AS DATE), currency
)
SELECT order_date, currency, CAST(s AS DECIMAL(24,2)) AS daily_revenue, n AS order_count,
       CAST(CAST(((20000 * s_cents + n) // (2 * n) + 5000) // 10000 AS DECIMAL(14,0)) * 0.01 AS DECIMAL(14,2))
         AS avg_order_value
FROM per_day ORDER BY order_date, currency"""


#: The six marts' groupings as plain SQL (DuckDB dialect) over the bronze tables,
#: without the run-time column; used to test counts over the marts.
MART_CTES = silver_sql.SILVER_ALL_CTES + """, completed_orders AS (
  SELECT * FROM silver_orders WHERE order_status = 'completed'
), mart_daily_revenue AS (
  SELECT CAST(order_timestamp AS DATE) AS order_date, currency, sum(total_amount) AS daily_revenue
  FROM completed_orders GROUP BY 1, 2
), mart_sales_by_country AS (
  SELECT CAST(o.order_timestamp AS DATE) AS order_date, c.country, o.currency, sum(o.total_amount) AS gross_revenue
  FROM completed_orders o JOIN silver_customers c USING (customer_id) GROUP BY 1, 2, 3
), product_sales AS (
  SELECT i.product_id, o.currency, sum(i.quantity) AS units_sold, sum(i.line_total) AS product_revenue
  FROM silver_order_items i JOIN completed_orders o USING (order_id) GROUP BY 1, 2
), mart_top_products AS (
  SELECT * FROM (
    SELECT s.*, dense_rank() OVER (ORDER BY s.product_revenue DESC) AS revenue_rank
    FROM product_sales s JOIN silver_products p USING (product_id)) WHERE revenue_rank <= 100
), mart_customer_revenue AS (
  SELECT o.customer_id, o.currency, sum(o.total_amount) AS lifetime_revenue
  FROM completed_orders o JOIN silver_customers c USING (customer_id) GROUP BY 1, 2
), mart_payment_success_rate AS (
  SELECT CAST(payment_timestamp AS DATE) AS payment_date, payment_method, currency,
         count(*) FILTER (WHERE payment_status = 'paid') / count(*) AS success_rate
  FROM silver_payments GROUP BY 1, 2, 3
), mart_shipment_delivery_summary AS (
  SELECT CAST(shipment_timestamp AS DATE) AS shipment_date, shipping_country, carrier, count(*) AS shipment_count
  FROM silver_shipments GROUP BY 1, 2, 3
)"""

GOLD_ROW_COUNTS_SQL = f"WITH {MART_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS table_name, count(*) AS row_count FROM mart_{m}" for m in MART_NAMES
)
