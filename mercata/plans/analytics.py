"""Commerce analytics over silver and gold: rollups, cohorts, scores, sequences, reconciliations.

Every function takes silver (or mart) DataFrames and returns a DataFrame.
Groupings use Spark's partial aggregation; per-customer or per-order
"first/last" choices are arg-min/arg-max aggregates over structs rather than
windows, so a customer placing a large share of all orders is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions import columns as C
from mercata.operators import baskets
from mercata.operators.graph import connected_components, star_edges
from mercata.operators.ranking import quintile_score, sequence_within, value_ranks
from mercata.plans import commerce as K
from mercata.plans import silver as silver_sql
from mercata.plans.gold import completed
from mercata.session import materialize

# Sales tax by customer country, and the rate for any other country.
TAX_RATES = {"US": "0.08", "CA": "0.12", "MX": "0.16", "CO": "0.19", "ES": "0.21", "BR": "0.17", "AR": "0.18", "CL": "0.19"}
DEFAULT_TAX_RATE = "0.10"
# Orders at or above this subtotal ship free.
FREE_SHIPPING_FROM = "120.00"


def _orders_with_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return completed(orders).join(customers.select("customer_id", "country"), "customer_id")


def fulfillment_timeline(orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every order with the times it was paid, shipped and wholly delivered, and the stage it has reached."""
    paid = payments.filter("payment_status = 'paid'").groupBy("order_id").agg(F.min("payment_timestamp").alias("paid_at"))
    all_arrived = F.count("delivery_timestamp") == F.count(F.lit(1))
    sent = shipments.groupBy("order_id").agg(
        F.min("shipment_timestamp").alias("shipped_at"), F.when(all_arrived, F.max("delivery_timestamp")).alias("delivered_at")
    )
    stage = F.when(F.col("order_status") == "cancelled", "cancelled")
    for name in ("delivered", "shipped", "paid"):
        stage = stage.when(F.col(f"{name}_at").isNotNull(), name)
    steps = {"payment": "paid_at", "shipment": "shipped_at", "delivery": "delivered_at"}
    return orders.join(paid, "order_id", "left").join(sent, "order_id", "left").select(
        "order_id",
        "order_status",
        "order_timestamp",
        *steps.values(),
        *[C.hours_between("order_timestamp", at).alias(f"hours_to_{step}") for step, at in steps.items()],
        stage.otherwise("placed").alias("stage"),
    )


def revenue_concentration(customer_revenue: DataFrame) -> DataFrame:
    """Customers of each currency by lifetime revenue, with running totals and shares.

    Rows are sorted into ranges across the cluster and numbered within their
    range; totals of the ranges supply what comes before, so one currency may hold
    nearly all customers.
    """
    ordered = customer_revenue.select("customer_id", "currency", "lifetime_revenue").orderBy("currency", F.desc("lifetime_revenue"), "customer_id")
    ranges = materialize(ordered.withColumn("_range", F.spark_partition_id()), "customers-by-revenue")
    sums = ranges.groupBy("currency", "_range").agg(F.count(F.lit(1)).alias("_n"), F.sum("lifetime_revenue").alias("_sum"))
    whole = Window.partitionBy("currency")
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "currency",
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.sum("_n").over(whole).alias("_customers"),
        F.sum("_sum").over(whole).alias("_total"),
    )
    own = Window.partitionBy("currency", "_range").orderBy(F.desc("lifetime_revenue"), "customer_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranges.withColumns({"_row": F.row_number().over(own), "_running": F.sum("lifetime_revenue").over(own)}).join(offsets, ["currency", "_range"])
    position, running = F.col("_n_before") + F.col("_row"), F.col("_sum_before") + F.col("_running")
    share = lambda part: F.when(F.col("_total") != 0, part.cast("double") / F.col("_total").cast("double"))
    return placed.select(
        "customer_id",
        "currency",
        "lifetime_revenue",
        position.cast("bigint").alias("revenue_position"),
        running.cast("decimal(28,2)").alias("cumulative_revenue"),
        share(F.col("lifetime_revenue")).alias("revenue_share"),
        share(running).alias("cumulative_share"),
        (position / F.col("_customers")).alias("customer_share"),
    )


def monthly_revenue_rollup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, orders and customers by year, month and country with month, year and grand subtotals."""
    base = _orders_with_country(orders, customers).select(
        F.year("order_timestamp").alias("order_year"),
        F.month("order_timestamp").alias("order_month"),
        "country",
        "order_id",
        "customer_id",
        "total_amount",
    )
    level = (
        F.when(F.col("_gid") == 0, "country")
        .when(F.col("_gid") == 1, "month")
        .when(F.col("_gid") == 3, "year")
        .otherwise("all")
    )
    return (
        base.rollup("order_year", "order_month", "country")
        .agg(
            C.money_sum("total_amount").alias("revenue"),
            F.count("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.grouping_id().alias("_gid"),
        )
        .select(
            F.col("order_year").cast("int"),
            F.col("order_month").cast("int"),
            "country",
            level.alias("level"),
            "revenue",
            "order_count",
            "customer_count",
        )
    )


def completed_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Silver lines of completed orders with the order's customer, time and currency."""
    return order_items.join(
        completed(orders).select("order_id", "customer_id", "order_timestamp", "currency"), "order_id"
    )


def category_country_cube(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Line revenue and units by category and customer country with every subtotal combination."""
    lines = (
        completed_lines(order_items, orders)
        .join(products.select("product_id", "category"), "product_id")
        .join(customers.select("customer_id", "country"), "customer_id")
    )
    return (
        lines.cube("category", "country")
        .agg(
            F.grouping_id().cast("int").alias("grouping_id"),
            C.money_sum("line_total").alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .select("category", "country", "grouping_id", "revenue", "units", "line_count", "order_count")
    )


def payment_method_pivot(payments: DataFrame) -> DataFrame:
    """Daily paid amount with one column per payment method, and the day's total."""
    paid = payments.filter(F.col("payment_status") == "paid").select(
        C.utc_date("payment_timestamp").alias("payment_date"), "payment_method", "payment_amount"
    )
    pivoted = (
        paid.groupBy("payment_date")
        .pivot("payment_method", list(K.PAYMENT_METHODS))
        .agg(F.sum("payment_amount"))
    )
    totals = paid.groupBy("payment_date").agg(C.money_sum("payment_amount").alias("total_paid"))
    return pivoted.join(totals, "payment_date").select(
        "payment_date",
        *[F.col(m).cast("decimal(24,2)").alias(m) for m in K.PAYMENT_METHODS],
        "total_paid",
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly activity of cohorts defined by the month of each customer's first completed order."""
    done = completed(orders).select("customer_id", C.month_start("order_timestamp").alias("activity_month"))
    active = done.distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "activity_month",
            F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
            "active_customers",
            "cohort_size",
            C.rate("active_customers", "cohort_size").alias("retention"),
        )
    )


def rfm_scores(orders: DataFrame, as_of: dt.date = dt.date(2026, 3, 2)) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 per customer with a completed order.

    A score comes from the position of the first customer sharing the value
    when customers are sorted worst to best; positions are computed by the
    distributed ``value_ranks`` operator, never in one task.
    """
    measures = (
        completed(orders)
        .groupBy("customer_id")
        .agg(
            F.max(C.utc_date("order_timestamp")).alias("_last_day"),
            F.count("order_id").alias("frequency"),
            C.money_sum("total_amount").alias("monetary"),
        )
        .withColumn("recency_days", F.datediff(F.lit(as_of), F.col("_last_day")).cast("int"))
    )
    measures = materialize(measures, "customer-measures")
    r = value_ranks(measures, "recency_days", ascending=False).select(
        "recency_days", quintile_score(F.col("_rank"), F.col("_n")).alias("r_score")
    )
    f = value_ranks(measures, "frequency").select(
        "frequency", quintile_score(F.col("_rank"), F.col("_n")).alias("f_score")
    )
    m = value_ranks(measures, "monetary").select(
        "monetary", quintile_score(F.col("_rank"), F.col("_n")).alias("m_score")
    )
    return (
        measures.join(r, "recency_days")
        .join(f, "frequency")
        .join(m, "monetary")
        .select(
            "customer_id",
            "recency_days",
            "frequency",
            "monetary",
            "r_score",
            "f_score",
            "m_score",
            (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int").alias("rfm"),
        )
    )


def repeat_purchase_intervals(orders: DataFrame) -> DataFrame:
    """Gap in hours between consecutive completed orders of each customer."""
    done = completed(orders).select("customer_id", "order_id", "order_timestamp")
    seq = sequence_within(
        done,
        "customer_id",
        ["order_timestamp", "order_id"],
        ["order_timestamp", "order_id"],
        C.utc_date("order_timestamp"),
    )
    return seq.filter(F.col("_position") >= 2).select(
        "customer_id",
        "order_id",
        F.col("_prev_order_id").alias("previous_order_id"),
        F.col("_position").alias("order_number"),
        C.hours_between("_prev_order_timestamp", "order_timestamp").alias("gap_hours"),
    )


def daily_series(daily: DataFrame) -> DataFrame:
    """The daily revenue mart on a gap-free calendar per currency, with running and 7-day sums.

    The calendar is generated per currency from its first to its last day, so
    its size is bounded by the date span, not by the number of orders.
    """
    span = daily.groupBy("currency").agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    calendar = span.select("currency", F.explode(F.sequence("_lo", "_hi")).alias("order_date"))
    days = calendar.join(daily.select("currency", "order_date", "daily_revenue", "order_count"), ["currency", "order_date"], "left")
    w = Window.partitionBy("currency").orderBy("order_date")
    day_revenue = F.coalesce(F.col("daily_revenue"), F.lit(0)).cast("decimal(24,2)")
    return days.select(
        "currency",
        "order_date",
        day_revenue.alias("day_revenue"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
    ).select(
        "*",
        F.sum("day_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(28,2)").alias("cumulative_revenue"),
        F.sum("day_revenue").over(w.rowsBetween(-6, 0)).cast("decimal(28,2)").alias("trailing_7d_revenue"),
    )


def daily_revenue_anomalies(series: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Each day's revenue against the mean and spread of the previous ``window_days`` days."""
    w = Window.partitionBy("currency").orderBy("order_date").rowsBetween(-window_days, -1)
    x = F.col("day_revenue").cast("double")
    scored = series.select(
        "currency",
        "order_date",
        "day_revenue",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg(x).over(w).alias("baseline_mean"),
        F.stddev_pop(x).over(w).alias("baseline_std"),
    ).filter(F.col("_n") == window_days)
    z = F.when(F.col("baseline_std") == 0, F.lit(None).cast("double")).otherwise(
        (F.col("day_revenue").cast("double") - F.col("baseline_mean")) / F.col("baseline_std")
    )
    return scored.select(
        "currency", "order_date", "day_revenue", "baseline_mean", "baseline_std", z.alias("z_score")
    ).withColumn("is_anomaly", F.coalesce(F.abs(F.col("z_score")) > threshold, F.lit(False)))


def category_margin(order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly gross sales, discounts, revenue, cost and margin per product category."""
    lines = completed_lines(order_items, orders).join(
        products.select("product_id", "category", F.col("cost").alias("_unit_cost")), "product_id"
    )
    agg = lines.groupBy(C.month_start("order_timestamp").alias("month"), "category").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(28,2)").alias("gross_sales"),
        C.money_sum("discount_amount").alias("discounts"),
        C.money_sum("line_total").alias("revenue"),
        F.sum(F.col("quantity") * F.col("_unit_cost")).cast("decimal(28,2)").alias("cost"),
    )
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(29,2)")
    return agg.select(
        "month",
        "category",
        "gross_sales",
        "discounts",
        "revenue",
        "cost",
        margin.alias("margin"),
        F.when(F.col("revenue") == 0, F.lit(None).cast("double"))
        .otherwise(F.round(margin.cast("double") / F.col("revenue").cast("double"), 4))
        .alias("margin_rate"),
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Monthly orders by status with completion and cancellation rates."""
    return (
        orders.groupBy(C.month_start("order_timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            C.status_count("order_status", "completed").alias("completed"),
            C.status_count("order_status", "pending").alias("pending"),
            C.status_count("order_status", "cancelled").alias("cancelled"),
        )
        .withColumn("completion_rate", C.rate("completed", "orders"))
        .withColumn("cancel_rate", C.rate("cancelled", "orders"))
    )


def first_orders(orders: DataFrame) -> DataFrame:
    """Each customer's first completed order (earliest time, then lowest id), as an arg-min aggregate."""
    first = F.min(F.struct("order_timestamp", "order_id", "total_amount")).alias("_f")
    return (
        completed(orders)
        .groupBy("customer_id")
        .agg(first)
        .select("customer_id", "_f.order_timestamp", "_f.order_id", "_f.total_amount")
    )


def first_orders_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """New customers per month and country by their first completed order, with its revenue."""
    return (
        first_orders(orders)
        .join(customers.select("customer_id", "country"), "customer_id")
        .groupBy(C.month_start("order_timestamp").alias("month"), "country")
        .agg(
            F.count(F.lit(1)).alias("new_customers"),
            C.money_sum("total_amount").alias("first_order_revenue"),
        )
    )


def approx_daily_distinct_customers(orders: DataFrame, log_size: int = 14) -> DataFrame:
    """Per day and currency: exact completed orders and an estimate of buying customers.

    The theta sketch is exact until it holds about 2**``log_size`` customers.
    """
    return (
        completed(orders)
        .groupBy(C.utc_date("order_timestamp").alias("order_date"), "currency")
        .agg(
            F.count("order_id").alias("exact_orders"),
            F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_size)).alias("_approx"),
        )
        .select(
            "order_date",
            "currency",
            "exact_orders",
            F.least(F.col("_approx"), F.col("exact_orders")).cast("bigint").alias("approx_customers"),
        )
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_delivery_hours_quantiles(shipments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery hours per carrier (mergeable sketches)."""
    delivered = shipments.filter(
        (F.col("shipment_status") == "delivered") & F.col("delivery_timestamp").isNotNull()
    ).select("carrier", C.hours_between("shipment_timestamp", "delivery_timestamp").alias("_h"))
    q = F.percentile_approx("_h", list(QUANTILES), accuracy)
    return (
        delivered.groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
        .select(
            "carrier",
            "deliveries",
            F.col("_q")[0].alias("p50_hours"),
            F.col("_q")[1].alias("p90_hours"),
            F.col("_q")[2].alias("p99_hours"),
        )
    )


def approx_order_value_quantiles(orders: DataFrame, customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile completed-order value per customer country."""
    q = F.percentile_approx("total_amount", list(QUANTILES), accuracy)
    return (
        _orders_with_country(orders, customers)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "country",
            "orders",
            F.col("_q")[0].cast("decimal(12,2)").alias("p50_total"),
            F.col("_q")[1].cast("decimal(12,2)").alias("p90_total"),
            F.col("_q")[2].cast("decimal(12,2)").alias("p99_total"),
        )
    )


def heavy_hitter_products(order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    One scan of the lines: per-product counts are combined map-side and the
    total is the sum of those counts, so the hot product costs one partial
    row per task. The counts are exact, which meets any approximation bound.
    """
    per_product = order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = per_product.agg(F.sum("approx_lines")).scalar()
    return (
        per_product.filter(F.col("approx_lines") >= F.lit(share) * total)
        .select("product_id", F.col("approx_lines").cast("bigint"))
    )


def order_payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's total against what its paid attempts collected: unpaid, exact, under or over."""
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(F.col("payment_status") == "paid", F.col("payment_amount"))).alias("_paid"),
        F.count_if(F.col("payment_status") == "paid").alias("_paid_n"),
    )
    joined = orders.select("order_id", "order_status", "total_amount").join(per_order, "order_id", "left")
    paid = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(24,2)")
    state = (
        F.when(F.coalesce(F.col("_paid_n"), F.lit(0)) == 0, "unpaid")
        .when(paid == F.col("total_amount"), "exact")
        .when(paid < F.col("total_amount"), "under")
        .otherwise("over")
    )
    return joined.select(
        "order_id",
        "order_status",
        "total_amount",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        paid.alias("paid_amount"),
        (F.col("total_amount") - paid).cast("decimal(25,2)").alias("balance"),
        state.alias("state"),
    )


def payment_retry_outcomes(payments: DataFrame) -> DataFrame:
    """First against last attempt of orders with several attempts (arg-min/arg-max aggregates)."""
    attempt = F.struct("payment_timestamp", "payment_id", "payment_status", "payment_method")
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(attempt).alias("_first"),
        F.max(attempt).alias("_last"),
    )
    return per_order.filter(F.col("attempts") >= 2).select(
        "order_id",
        "attempts",
        F.col("_first.payment_status").alias("first_status"),
        F.col("_first.payment_method").alias("first_method"),
        F.col("_last.payment_status").alias("last_status"),
        F.col("_last.payment_method").alias("last_method"),
        ((F.col("_first.payment_status") != "paid") & (F.col("_last.payment_status") == "paid")).alias(
            "recovered"
        ),
        (C.seconds_between("_first.payment_timestamp", "_last.payment_timestamp") / F.lit(60.0)).alias(
            "minutes_to_last"
        ),
    )


def shipments_before_payment(shipments: DataFrame, payments: DataFrame) -> DataFrame:
    """As-of join: each shipment with its order's latest attempt at or before the ship time.

    An equi-join on order_id with a time residual, then an arg-max per
    shipment; shipments without an earlier attempt keep NULLs.
    """
    s = shipments.select("shipment_id", "order_id", "shipment_timestamp").alias("s")
    p = payments.select("order_id", "payment_timestamp", "payment_id", "payment_status").alias("p")
    cond = (F.col("s.order_id") == F.col("p.order_id")) & (
        F.col("p.payment_timestamp") <= F.col("s.shipment_timestamp")
    )
    joined = s.join(p, cond, "left")
    best = F.max(
        F.when(
            F.col("p.payment_id").isNotNull(),
            F.struct("p.payment_timestamp", "p.payment_id", "p.payment_status"),
        )
    ).alias("_asof")
    return (
        joined.groupBy("s.shipment_id", "s.order_id", "s.shipment_timestamp")
        .agg(best, F.count_if(F.col("p.payment_status") == "paid").alias("_paid"))
        .select(
            "shipment_id",
            "order_id",
            "shipment_timestamp",
            F.col("_asof.payment_id").alias("asof_payment_id"),
            F.col("_asof.payment_status").alias("asof_status"),
            (F.col("_paid") > 0).alias("paid_before_ship"),
        )
    )


def carrier_sla(shipments: DataFrame, sla_hours: int = 120) -> DataFrame:
    """Monthly on-time delivery per carrier and destination against a delivery-time target."""
    on_time = (
        (F.col("shipment_status") == "delivered")
        & F.col("delivery_timestamp").isNotNull()
        & (C.seconds_between("shipment_timestamp", "delivery_timestamp") <= sla_hours * 3600)
    )
    return (
        shipments.groupBy(C.month_start("shipment_timestamp").alias("month"), "carrier", "shipping_country")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            C.status_count("shipment_status", "delivered").alias("delivered"),
            F.count_if(on_time).alias("on_time"),
        )
        .withColumn("on_time_rate", C.rate("on_time", "shipments"))
    )


def shipping_country_mismatch(shipments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Shipments sent to a country other than their customer's."""
    return (
        shipments.select("shipment_id", "order_id", "shipping_country")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", F.col("country").alias("customer_country")), "customer_id")
        .filter(F.col("customer_country") != F.col("shipping_country"))
        .select("shipment_id", "order_id", "customer_id", "customer_country", "shipping_country")
    )


def top_products_per_category(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, n: int = 5
) -> DataFrame:
    """Best products by revenue within each category, keeping the top ``n`` dense ranks.

    Lines are aggregated per product first; the window then ranks one row
    per product within its category, bounded by the catalog size.
    """
    per_product = (
        order_items.join(completed(orders).select("order_id"), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(
            C.money_sum("line_total").alias("product_revenue"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
        )
        .join(products.select("product_id", "product_name", "category"), "product_id")
    )
    w = Window.partitionBy("category").orderBy(F.col("product_revenue").desc())
    return (
        per_product.withColumn("category_rank", F.dense_rank().over(w).cast("int"))
        .filter(F.col("category_rank") <= n)
        .select("category", "product_id", "product_name", "product_revenue", "units_sold", "category_rank")
    )


def tax_rate(country) -> F.Column:
    expr = F.lit(DEFAULT_TAX_RATE).cast("decimal(4,2)")
    for code, r in reversed(list(TAX_RATES.items())):
        expr = F.when(country == code, F.lit(r).cast("decimal(4,2)")).otherwise(expr)
    return expr


def reprice_orders(orders: DataFrame, order_items: DataFrame, customers: DataFrame) -> DataFrame:
    """Recompute subtotal, tax, shipping and total from lines and customer country; flag disagreement."""
    sums = order_items.groupBy("order_id").agg(F.sum("line_total").alias("_lines"))
    base = (
        orders.join(sums, "order_id", "left")
        .join(customers.select("customer_id", "country"), "customer_id", "left")
    )
    subtotal = F.coalesce(F.col("_lines"), F.lit(0)).cast("decimal(22,2)")
    tax = F.round(subtotal * tax_rate(F.col("country")), 2).cast("decimal(22,2)")
    free = (F.col("order_status") == "cancelled") | (subtotal >= F.lit(FREE_SHIPPING_FROM).cast("decimal(12,2)"))
    shipping = F.when(free, F.lit(0).cast("decimal(12,2)")).otherwise(F.col("shipping_amount")).cast("decimal(12,2)")
    out = base.select(
        "order_id",
        subtotal.alias("subtotal"),
        tax.alias("tax"),
        shipping.alias("shipping"),
        "subtotal_amount",
        "tax_amount",
        "shipping_amount",
        "total_amount",
    ).withColumn("total", (F.col("subtotal") + F.col("tax") + F.col("shipping")).cast("decimal(24,2)"))
    matches = (
        (F.col("subtotal") == F.col("subtotal_amount"))
        & (F.col("tax") == F.col("tax_amount"))
        & (F.col("shipping") == F.col("shipping_amount"))
        & (F.col("total") == F.col("total_amount"))
    )
    return out.select("order_id", "subtotal", "tax", "shipping", "total", F.coalesce(matches, F.lit(False)).alias("matches_stored"))


def top_customers(customer_revenue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest lifetime revenue (a top-k, not a full sort)."""
    return customer_revenue.orderBy(
        F.col("lifetime_revenue").desc(), F.col("customer_id").asc(), F.col("currency").asc()
    ).limit(n).select(
        "customer_id", "currency", "email", "country", "customer_segment", "completed_orders", "lifetime_revenue"
    )


def completed_baskets(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (basket, item) of completed orders' silver lines."""
    lines = order_items.join(completed(orders).select("order_id"), "order_id", "left_semi")
    return baskets.basket_items(lines)


def product_pairs(order_items: DataFrame, orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Products bought together in completed orders: counts, support, confidence and lift."""
    return baskets.pair_statistics(completed_baskets(order_items, orders), min_orders)


def frequent_itemsets(order_items: DataFrame, orders: DataFrame, min_support: float = 0.001) -> DataFrame:
    """All product sets held by at least ``min_support`` of completed-order baskets."""
    return baskets.frequent_itemsets(completed_baskets(order_items, orders), min_support)


def customer_identity_clusters(customers_per_id: DataFrame) -> DataFrame:
    """Customer records of one person: linked by a shared non-empty email, or equal name, city and signup.

    Clusters are connected components, so chains of links join records that
    share nothing directly; each is named by its smallest customer id.
    """
    by_email = star_edges(
        customers_per_id.filter(F.col("email").isNotNull() & (F.col("email") != "")),
        "customer_id",
        [F.col("email")],
    )
    person = ["first_name", "last_name", "city", "signup_date"]
    complete = customers_per_id
    for c in person:
        complete = complete.filter(F.col(c).isNotNull())
    by_person = star_edges(complete, "customer_id", [F.col(c) for c in person])
    nodes = customers_per_id.select(F.col("customer_id").alias("node"))
    comp = connected_components(nodes, by_email.unionByName(by_person))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


# Reference statements in plain SQL (DuckDB dialect) over bronze_customers and
# bronze_orders, built on the silver reference statements; used to test the
# plans above. Rates are rounded half-up to 4 places in integer arithmetic.

def _sql_rate(part: str, whole: str) -> str:
    half_up = f"sign({part}) * ((20000 * abs({part}) + {whole}) // (2 * {whole})) / 10000.0"
    return f"CASE WHEN {whole} = 0 THEN 1.0 ELSE {half_up} END"


_ORDERS = silver_sql.SILVER_ORDERS_CTES

ORDER_STATUS_FUNNEL_SQL = f"""WITH {_ORDERS}, per_month AS (
  SELECT CAST(date_trunc('month', order_timestamp) AS DATE) AS month, count(*) AS orders,
         count(*) FILTER (WHERE order_status = 'completed') AS completed,
         count(*) FILTER (WHERE order_status = 'pending') AS pending,
         count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled
  FROM silver_orders GROUP BY 1
)
SELECT month, orders, completed, pending, cancelled,
       {_sql_rate('completed', 'orders')} AS completion_rate, {_sql_rate('cancelled', 'orders')} AS cancel_rate
FROM per_month"""

ORDERS_BEFORE_SIGNUP_SQL = f"""WITH {_ORDERS}
SELECT o.order_id, o.customer_id, o.order_timestamp, c.signup_date,
       CAST(c.signup_date - CAST(o.order_timestamp AS DATE) AS INTEGER) AS days_early
FROM silver_orders o JOIN silver_customers c USING (customer_id)
WHERE CAST(o.order_timestamp AS DATE) < c.signup_date"""

FIRST_ORDERS_BY_MONTH_SQL = f"""WITH {_ORDERS}, firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, order_timestamp, total_amount,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_timestamp, order_id) AS rn
    FROM silver_orders WHERE order_status = 'completed') WHERE rn = 1
)
SELECT CAST(date_trunc('month', f.order_timestamp) AS DATE) AS month, c.country,
       count(*) AS new_customers, CAST(sum(f.total_amount) AS DECIMAL(24,2)) AS first_order_revenue
FROM firsts f JOIN silver_customers c USING (customer_id)
GROUP BY 1, 2"""

REPEAT_PURCHASE_INTERVALS_SQL = f"""WITH {_ORDERS}, seq AS (
  SELECT customer_id, order_id, order_timestamp,
         lag(order_id) OVER w AS previous_order_id, lag(order_timestamp) OVER w AS previous_ts,
         row_number() OVER w AS order_number
  FROM silver_orders WHERE order_status = 'completed'
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp, order_id)
)
SELECT customer_id, order_id, previous_order_id, CAST(order_number AS INTEGER) AS order_number,
       (epoch(order_timestamp) - epoch(previous_ts)) / 3600.0 AS gap_hours
FROM seq WHERE order_number >= 2"""

MONTHLY_REVENUE_ROLLUP_SQL = f"""WITH {_ORDERS}, base AS (
  SELECT CAST(year(o.order_timestamp) AS INTEGER) AS order_year, CAST(month(o.order_timestamp) AS INTEGER) AS order_month,
         c.country, o.order_id, o.customer_id, o.total_amount
  FROM silver_orders o JOIN silver_customers c USING (customer_id)
  WHERE o.order_status = 'completed'
)
SELECT order_year, order_month, country,
       CASE grouping(order_year, order_month, country) WHEN 0 THEN 'country' WHEN 1 THEN 'month'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       CAST(sum(total_amount) AS DECIMAL(24,2)) AS revenue, count(order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count
FROM base GROUP BY ROLLUP (order_year, order_month, country)"""

TOP10_CUSTOMERS_SQL = f"""WITH {_ORDERS}, totals AS (
  SELECT customer_id, currency, count(*) AS completed_orders, CAST(sum(total_amount) AS DECIMAL(24,2)) AS lifetime_revenue
  FROM silver_orders WHERE order_status = 'completed' GROUP BY customer_id, currency
)
SELECT t.customer_id, t.currency, c.email, c.country, c.customer_segment, t.completed_orders, t.lifetime_revenue
FROM totals t JOIN silver_customers c USING (customer_id)
ORDER BY t.lifetime_revenue DESC, t.customer_id, t.currency
LIMIT 10"""

_ALL = silver_sql.SILVER_ALL_CTES

ORDER_PAYMENT_RECONCILIATION_SQL = f"""WITH {_ALL}, per_order AS (
  SELECT order_id, count(*) AS attempts,
         sum(payment_amount) FILTER (WHERE payment_status = 'paid') AS paid,
         count(*) FILTER (WHERE payment_status = 'paid') AS paid_n
  FROM silver_payments GROUP BY order_id
)
SELECT o.order_id, o.order_status, o.total_amount, coalesce(p.attempts, 0) AS attempts,
       CAST(coalesce(p.paid, 0) AS DECIMAL(24,2)) AS paid_amount,
       CAST(o.total_amount - coalesce(p.paid, 0) AS DECIMAL(25,2)) AS balance,
       CASE WHEN coalesce(p.paid_n, 0) = 0 THEN 'unpaid' WHEN coalesce(p.paid, 0) = o.total_amount THEN 'exact'
            WHEN coalesce(p.paid, 0) < o.total_amount THEN 'under' ELSE 'over' END AS state
FROM silver_orders o LEFT JOIN per_order p USING (order_id)"""

PAYMENT_RETRY_OUTCOMES_SQL = f"""WITH {_ALL}, ranked AS (
  SELECT order_id, payment_timestamp, payment_status, payment_method,
         row_number() OVER (PARTITION BY order_id ORDER BY payment_timestamp, payment_id) AS first_rn,
         row_number() OVER (PARTITION BY order_id ORDER BY payment_timestamp DESC, payment_id DESC) AS last_rn,
         count(*) OVER (PARTITION BY order_id) AS attempts
  FROM silver_payments
)
SELECT f.order_id, f.attempts, f.payment_status AS first_status, f.payment_method AS first_method,
       l.payment_status AS last_status, l.payment_method AS last_method,
       f.payment_status <> 'paid' AND l.payment_status = 'paid' AS recovered,
       (epoch(l.payment_timestamp) - epoch(f.payment_timestamp)) / 60.0 AS minutes_to_last
FROM ranked f JOIN ranked l ON f.order_id = l.order_id AND f.first_rn = 1 AND l.last_rn = 1
WHERE f.attempts >= 2"""

SHIPPING_COUNTRY_MISMATCH_SQL = f"""WITH {_ALL}
SELECT s.shipment_id, s.order_id, o.customer_id, c.country AS customer_country, s.shipping_country
FROM silver_shipments s JOIN silver_orders o USING (order_id) JOIN silver_customers c ON c.customer_id = o.customer_id
WHERE c.country <> s.shipping_country"""

CARRIER_SLA_SQL = f"""WITH {_ALL}, per_group AS (
  SELECT CAST(date_trunc('month', shipment_timestamp) AS DATE) AS month, carrier, shipping_country,
         count(*) AS shipments, count(*) FILTER (WHERE shipment_status = 'delivered') AS delivered,
         count(*) FILTER (WHERE shipment_status = 'delivered' AND delivery_timestamp IS NOT NULL
                          AND epoch(delivery_timestamp) - epoch(shipment_timestamp) <= 120 * 3600) AS on_time
  FROM silver_shipments GROUP BY 1, 2, 3
)
SELECT month, carrier, shipping_country, shipments, delivered, on_time, {_sql_rate('on_time', 'shipments')} AS on_time_rate
FROM per_group"""

CATEGORY_MARGIN_SQL = f"""WITH {_ALL}, lines AS (
  SELECT CAST(date_trunc('month', o.order_timestamp) AS DATE) AS month, p.category, i.quantity, i.unit_price,
         i.discount_amount, i.line_total, p.cost AS unit_cost
  FROM silver_order_items i JOIN silver_orders o USING (order_id) JOIN silver_products p USING (product_id)
  WHERE o.order_status = 'completed'
), per_group AS (
  SELECT month, category, CAST(sum(quantity * unit_price) AS DECIMAL(28,2)) AS gross_sales,
         CAST(sum(discount_amount) AS DECIMAL(24,2)) AS discounts, CAST(sum(line_total) AS DECIMAL(24,2)) AS revenue,
         CAST(sum(quantity * unit_cost) AS DECIMAL(28,2)) AS cost
  FROM lines GROUP BY month, category
)
SELECT month, category, gross_sales, discounts, revenue, cost, CAST(revenue - cost AS DECIMAL(29,2)) AS margin,
       CASE WHEN revenue = 0 THEN NULL
            ELSE {_sql_rate('CAST((revenue - cost) * 100 AS HUGEINT)', 'CAST(revenue * 100 AS HUGEINT)')} END AS margin_rate
FROM per_group"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {_ALL}, per_product AS (
  SELECT i.product_id, CAST(sum(i.line_total) AS DECIMAL(24,2)) AS product_revenue, sum(i.quantity) AS units_sold
  FROM silver_order_items i JOIN silver_orders o USING (order_id)
  WHERE o.order_status = 'completed' GROUP BY i.product_id
), ranked AS (
  SELECT p.category, r.product_id, p.product_name, r.product_revenue, r.units_sold,
         CAST(dense_rank() OVER (PARTITION BY p.category ORDER BY r.product_revenue DESC) AS INTEGER) AS category_rank
  FROM per_product r JOIN silver_products p USING (product_id)
)
SELECT * FROM ranked WHERE category_rank <= 5"""

PAYMENT_METHOD_PIVOT_SQL = f"""WITH {_ALL}, paid AS (
  SELECT CAST(payment_timestamp AS DATE) AS payment_date, payment_method, payment_amount
  FROM silver_payments WHERE payment_status = 'paid'
)
SELECT payment_date,
       {', '.join(f"CAST(sum(payment_amount) FILTER (WHERE payment_method = '{m}') AS DECIMAL(24,2)) AS {m}" for m in K.PAYMENT_METHODS)},
       CAST(sum(payment_amount) AS DECIMAL(24,2)) AS total_paid
FROM paid GROUP BY payment_date"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {_ORDERS}, active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_timestamp) AS DATE) AS activity_month
  FROM silver_orders WHERE order_status = 'completed'
), cohorts AS (
  SELECT customer_id, min(activity_month) AS cohort_month FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
), per_cell AS (
  SELECT c.cohort_month, a.activity_month, count(*) AS active_customers
  FROM active a JOIN cohorts c USING (customer_id) GROUP BY 1, 2
)
SELECT p.cohort_month, p.activity_month, CAST(datediff('month', p.cohort_month, p.activity_month) AS INTEGER) AS months_since,
       p.active_customers, s.cohort_size, {_sql_rate('p.active_customers', 's.cohort_size')} AS retention
FROM per_cell p JOIN sizes s USING (cohort_month)"""

SHIPMENTS_BEFORE_PAYMENT_SQL = f"""WITH {_ALL}, candidates AS (
  SELECT s.shipment_id, s.order_id, s.shipment_timestamp, p.payment_id, p.payment_status,
         row_number() OVER (PARTITION BY s.shipment_id ORDER BY p.payment_timestamp DESC, p.payment_id DESC) AS rn,
         count(*) FILTER (WHERE p.payment_status = 'paid') OVER (PARTITION BY s.shipment_id) AS paid_n
  FROM silver_shipments s LEFT JOIN silver_payments p
    ON p.order_id = s.order_id AND p.payment_timestamp <= s.shipment_timestamp
)
SELECT shipment_id, order_id, shipment_timestamp, payment_id AS asof_payment_id, payment_status AS asof_status,
       paid_n > 0 AS paid_before_ship
FROM candidates WHERE rn = 1"""

REPRICE_ORDERS_SQL = f"""WITH {_ALL}, sums AS (
  SELECT order_id, sum(line_total) AS lines FROM silver_order_items GROUP BY order_id
), priced AS (
  SELECT o.order_id, o.order_status, o.subtotal_amount, o.tax_amount, o.shipping_amount, o.total_amount,
         CAST(coalesce(s.lines, 0) AS DECIMAL(22,2)) AS subtotal,
         CASE c.country {' '.join(f"WHEN '{k}' THEN {v}" for k, v in TAX_RATES.items())} ELSE {DEFAULT_TAX_RATE} END AS rate
  FROM silver_orders o LEFT JOIN sums s USING (order_id) LEFT JOIN silver_customers c USING (customer_id)
), repriced AS (
  SELECT *, CAST(round(subtotal * rate, 2) AS DECIMAL(22,2)) AS tax,
         CAST(CASE WHEN order_status = 'cancelled' OR subtotal >= {FREE_SHIPPING_FROM} THEN 0 ELSE shipping_amount END
              AS DECIMAL(12,2)) AS shipping
  FROM priced
)
SELECT order_id, subtotal, tax, shipping, CAST(subtotal + tax + shipping AS DECIMAL(24,2)) AS total,
       coalesce(subtotal = subtotal_amount AND tax = tax_amount AND shipping = shipping_amount
                AND subtotal + tax + shipping = total_amount, false) AS matches_stored
FROM repriced"""

RUNNING_REVENUE_SQL = f"""WITH {_ORDERS}, daily AS (
  SELECT CAST(order_timestamp AS DATE) AS order_date, currency, sum(total_amount) AS revenue, count(*) AS n
  FROM silver_orders WHERE order_status = 'completed' GROUP BY 1, 2
), span AS (
  SELECT currency, min(order_date) AS lo, max(order_date) AS hi FROM daily GROUP BY currency
), calendar AS (
  SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS order_date FROM span
), days AS (
  SELECT c.currency, c.order_date, CAST(coalesce(d.revenue, 0) AS DECIMAL(24,2)) AS day_revenue,
         coalesce(d.n, 0) AS order_count
  FROM calendar c LEFT JOIN daily d USING (currency, order_date)
)
SELECT currency, order_date, day_revenue, order_count,
       CAST(sum(day_revenue) OVER (PARTITION BY currency ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cumulative_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY currency ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS trailing_7d_revenue
FROM days"""

RFM_SCORES_SQL = f"""WITH {_ORDERS}, m AS (
  SELECT customer_id, datediff('day', max(CAST(order_timestamp AS DATE)), DATE '2026-03-02') AS recency_days,
         count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(24,2)) AS monetary
  FROM silver_orders WHERE order_status = 'completed' GROUP BY customer_id
), ranked AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency) AS fr,
         rank() OVER (ORDER BY monetary) AS mr, count(*) OVER () AS n
  FROM m
), scored AS (
  SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days, frequency, monetary,
         CAST(1 + (5 * (rr - 1)) // n AS INTEGER) AS r_score, CAST(1 + (5 * (fr - 1)) // n AS INTEGER) AS f_score,
         CAST(1 + (5 * (mr - 1)) // n AS INTEGER) AS m_score
  FROM ranked
)
SELECT *, CAST(r_score * 100 + f_score * 10 + m_score AS INTEGER) AS rfm FROM scored"""

CATEGORY_COUNTRY_CUBE_SQL = f"""WITH {_ALL}, lines AS (
  SELECT p.category, c.country, i.line_total, i.quantity, i.order_id
  FROM silver_order_items i JOIN silver_orders o USING (order_id) JOIN silver_products p USING (product_id)
       JOIN silver_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'completed'
)
SELECT category, country, CAST(grouping(category, country) AS INTEGER) AS grouping_id,
       CAST(sum(line_total) AS DECIMAL(24,2)) AS revenue, sum(quantity) AS units, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count
FROM lines GROUP BY CUBE (category, country)"""

PRODUCT_PAIRS_SQL = f"""WITH {_ALL}, items AS (
  SELECT DISTINCT i.order_id AS basket, i.product_id AS item
  FROM silver_order_items i JOIN silver_orders o USING (order_id) WHERE o.order_status = 'completed'
), n AS (
  SELECT CAST(count(DISTINCT basket) AS DOUBLE) AS n FROM items
), holding AS (
  SELECT item, count(*) AS baskets FROM items GROUP BY item
), pairs AS (
  SELECT a.item AS product_a, b.item AS product_b, count(*) AS order_count
  FROM items a JOIN items b ON a.basket = b.basket AND a.item < b.item
  GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT p.product_a, p.product_b, p.order_count, p.order_count / n.n AS support,
       p.order_count / CAST(ha.baskets AS DOUBLE) AS confidence_a_b,
       p.order_count / CAST(hb.baskets AS DOUBLE) AS confidence_b_a,
       (p.order_count * n.n) / (CAST(ha.baskets AS DOUBLE) * hb.baskets) AS lift
FROM pairs p JOIN holding ha ON ha.item = p.product_a JOIN holding hb ON hb.item = p.product_b, n"""

HEAVY_HITTER_PRODUCTS_SQL = f"""WITH {_ALL}, per_product AS (
  SELECT product_id, count(*) AS approx_lines FROM silver_order_items GROUP BY product_id
)
SELECT product_id, approx_lines FROM per_product
WHERE approx_lines >= CAST(0.01 AS DOUBLE) * (SELECT count(*) FROM silver_order_items)"""
