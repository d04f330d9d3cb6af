"""Job entry points: each takes a SparkSession and the folder of landed tables.

A folder holds one Parquet table per name (``bronze_orders.parquet`` and so
on). Every job builds its result from the whole tables in that folder and
returns a DataFrame; nothing is collected to the driver. Jobs of silver tables,
marts, rejections and the change feed's tables replace the stored table, below
``spark.checkpoint.dir``, and return it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.models import commerce_models as models
from mercata.models.lifetime_value import lifetime_value
from mercata.plans import analytics, audits, cdc, drift, erasure, gold, incremental, journeys, outages, refresh, rejections, snapshots
from mercata.plans.commerce import CONTRACTS, ENTITIES
from mercata.plans.commerce import CUSTOMERS
from mercata.plans.silver import Silver, conform_rows
from mercata.session import new_work_dir, pin_utc, shared_dir
from mercata.sources.bronze import BronzeFolder
from mercata.sources.csv import read_raw_csv, write_csv
from mercata.sources.store import OPS, LakeStore


def silver_of(spark: SparkSession, folder: str, compat: bool = False, materialize: bool = False) -> Silver:
    """The silver tables of a folder; ``materialize`` checkpoints each one for jobs that use several."""
    bronze = BronzeFolder(spark, folder)
    return Silver(bronze.__getitem__, compat=compat, materialize=materialize)


def publish(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Replace the lake's table ``layer.name`` by ``df`` and return the stored table."""
    spark = pin_utc(df.sparkSession)
    return LakeStore(spark, f"{shared_dir(spark)}/lake").write(df, layer, name)


# Silver ---------------------------------------------------------------------


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, valid customers, one per id and one per email."""
    return publish(silver_of(spark, folder).customers, "silver", "customers")


def silver_customers_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Customers under the legacy rules, which lose every VIP customer, for side-by-side comparison."""
    return silver_of(spark, folder, compat=True).customers


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, valid catalog rows with cost inside the exact price band."""
    return publish(silver_of(spark, folder).products, "silver", "products")


def silver_products_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Products under the legacy rules, with the cost band computed in floating point."""
    return silver_of(spark, folder, compat=True).products


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, valid, reconciled orders of known customers."""
    return publish(silver_of(spark, folder).orders, "silver", "orders")


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of known orders and products whose totals match the order subtotal."""
    return publish(silver_of(spark, folder).order_items, "silver", "order_items")


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Valid payment attempts made on or after their known order."""
    return publish(silver_of(spark, folder).payments, "silver", "payments")


def silver_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Valid shipments of known non-cancelled orders, sent after ordering."""
    return publish(silver_of(spark, folder).shipments, "silver", "shipments")


# Gold -----------------------------------------------------------------------


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-order revenue, order count and average order value per day and currency."""
    return publish(gold.daily_revenue(silver_of(spark, folder).orders), "gold", "daily_revenue")


def daily_revenue_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue under the legacy rules, without VIP customers' orders, to measure that loss."""
    return gold.daily_revenue(silver_of(spark, folder, compat=True).orders)


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-order count, revenue and mean order value per day, country and currency."""
    s = silver_of(spark, folder)
    return publish(gold.sales_by_country(s.orders, s.customers), "gold", "sales_by_country")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products of completed orders by revenue, best 100 dense ranks."""
    s = silver_of(spark, folder)
    return publish(gold.top_products(s.order_items, s.orders, s.products), "gold", "top_products")


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders, lifetime revenue, mean order and last order per customer."""
    s = silver_of(spark, folder)
    return publish(gold.customer_revenue(s.orders, s.customers), "gold", "customer_revenue")


def payment_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Payment attempts by outcome and success rate per day, method and currency."""
    return publish(gold.payment_success_rate(silver_of(spark, folder).payments), "gold", "payment_success_rate")


def shipment_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments by status, mean delivery hours and delivery rate per day, country and carrier."""
    return publish(gold.shipment_delivery_summary(silver_of(spark, folder).shipments), "gold", "shipment_delivery_summary")


def marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return gold.build_marts(silver_of(spark, folder, materialize=True))


# Audits and accounting ------------------------------------------------------


def _latest(spark: SparkSession, folder: str) -> audits.LatestBronze:
    return audits.LatestBronze(BronzeFolder(spark, folder).__getitem__)


def audit_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landed child rows whose parent id is missing, for the five foreign keys."""
    return audits.orphans(_latest(spark, folder))


def audit_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landed lines and orders whose money identities fail."""
    return audits.arithmetic(_latest(spark, folder))


def audit_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landed orders whose subtotal differs from their line sum."""
    return audits.subtotals(_latest(spark, folder))


def audit_chronology(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and shipments before their order, deliveries before shipment."""
    return audits.chronology(_latest(spark, folder))


def audit_duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Emails used by more than one landed customer id."""
    return audits.duplicate_emails(_latest(spark, folder))


def audit_payment_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Payment attempts against bounds relative to the number of orders."""
    return audits.payment_volume(_latest(spark, folder))


def audit_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Silver tables against their declared types, non-null columns and keys."""
    s = silver_of(spark, folder, materialize=True)
    return audits.contract_audit({e: s.table(e) for e in ENTITIES})


def audit_orders_before_signup(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders placed before their customer's signup date."""
    s = silver_of(spark, folder)
    return audits.orders_before_signup(s.orders, s.customers)


def layer_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows and ids against silver rows per entity."""
    s = silver_of(spark, folder, materialize=True)
    return audits.layer_row_reconciliation(s.bronze, s)


def silver_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze row that misses silver, with the stage and rule that removed it."""
    return publish(rejections.silver_rejections(silver_of(spark, folder, materialize=True)), OPS, "silver_rejections")


def gold_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each of the six marts."""
    return audits.row_counts(marts(spark, folder))


def gold_mart_previews(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows of each of the six marts, to look over after a refresh."""
    return gold.mart_previews(marts(spark, folder))


def silver_rejections_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows and their share of each load, by stage and rule, to follow data quality over loads."""
    s = silver_of(spark, folder, materialize=True)
    return rejections.summary(rejections.silver_rejections(s), {e: s.bronze(e) for e in ENTITIES})


def gold_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in the key and measure columns of each mart."""
    return audits.null_counts(marts(spark, folder), audits.GOLD_NULL_COLUMNS)


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every column of the six bronze tables."""
    bronze = BronzeFolder(spark, folder)
    return audits.column_profile({f"bronze_{e}": bronze[e] for e in ENTITIES})


def load_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed loads whose prices, amounts or quantities are distributed unlike those of all earlier loads."""
    history = drift.LoadHistory(spark, new_work_dir(spark, "load-history"))
    history.take(BronzeFolder(spark, folder).__getitem__)
    return history.report()


# Analytics ------------------------------------------------------------------


def monthly_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and customers by year, month and country, with subtotals."""
    s = silver_of(spark, folder)
    return analytics.monthly_revenue_rollup(s.orders, s.customers)


def category_country_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue and units by category and country with every subtotal combination."""
    s = silver_of(spark, folder)
    return analytics.category_country_cube(s.order_items, s.orders, s.products, s.customers)


def payment_method_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily paid amount per payment method, one column per method."""
    return analytics.payment_method_pivot(silver_of(spark, folder).payments)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of cohorts by month of first completed order."""
    return analytics.customer_cohort_retention(silver_of(spark, folder).orders)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 per customer."""
    return analytics.rfm_scores(silver_of(spark, folder).orders)


def repeat_purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Hours between consecutive completed orders of each customer."""
    return analytics.repeat_purchase_intervals(silver_of(spark, folder).orders)


def running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue on a gap-free calendar with running and trailing seven-day sums."""
    return analytics.daily_series(gold.daily_revenue(silver_of(spark, folder).orders))


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's revenue scored against the previous four weeks."""
    return analytics.daily_revenue_anomalies(running_revenue(spark, folder))


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, discounts, cost and margin per product category."""
    s = silver_of(spark, folder)
    return analytics.category_margin(s.order_items, s.orders, s.products)


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of orders completed, pending and cancelled."""
    return analytics.order_status_funnel(silver_of(spark, folder).orders)


def first_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """New customers per month and country by their first completed order."""
    s = silver_of(spark, folder)
    return analytics.first_orders_by_month(s.orders, s.customers)


def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per day (theta sketch, exact for small sets)."""
    return analytics.approx_daily_distinct_customers(silver_of(spark, folder).orders)


def approx_delivery_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delivery-hour percentiles per carrier."""
    return analytics.approx_delivery_hours_quantiles(silver_of(spark, folder).shipments)


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products on at least one percent of all order lines."""
    return analytics.heavy_hitter_products(silver_of(spark, folder).order_items)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate order-value percentiles per customer country."""
    s = silver_of(spark, folder)
    return analytics.approx_order_value_quantiles(s.orders, s.customers)


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's total against what its paid attempts collected."""
    s = silver_of(spark, folder)
    return analytics.order_payment_reconciliation(s.orders, s.payments)


def order_fulfillment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """When each order was paid, shipped and delivered, and the stage it has reached."""
    s = silver_of(spark, folder)
    return analytics.fulfillment_timeline(s.orders, s.payments, s.shipments)


def customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by lifetime revenue with the share of revenue that the best of them bring."""
    s = silver_of(spark, folder)
    return analytics.revenue_concentration(gold.customer_revenue(s.orders, s.customers))


def payment_retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """First against last attempt for orders paid in several attempts."""
    return analytics.payment_retry_outcomes(silver_of(spark, folder).payments)


def shipments_before_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Each shipment with its order's payment state as of the ship time."""
    s = silver_of(spark, folder)
    return analytics.shipments_before_payment(s.shipments, s.payments)


def carrier_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly on-time delivery per carrier and destination."""
    return analytics.carrier_sla(silver_of(spark, folder).shipments)


def shipping_country_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments sent to a country other than the customer's."""
    s = silver_of(spark, folder)
    return analytics.shipping_country_mismatch(s.shipments, s.orders, s.customers)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Top five revenue ranks of products within each category."""
    s = silver_of(spark, folder)
    return analytics.top_products_per_category(s.order_items, s.orders, s.products)


def reprice_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders repriced from their lines and customer country, flagged when they disagree."""
    s = silver_of(spark, folder)
    return analytics.reprice_orders(s.orders, s.order_items, s.customers)


def top10_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest lifetime revenue."""
    s = silver_of(spark, folder)
    return analytics.top_customers(gold.customer_revenue(s.orders, s.customers))


def daily_revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily revenue mart in date order, as charted."""
    return gold.daily_revenue(silver_of(spark, folder).orders).drop("_processed_timestamp").orderBy("order_date", "currency")


def bronze_orders_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any 20 rows of the bronze orders table."""
    return BronzeFolder(spark, folder)["orders"].limit(20)


# Change feed ----------------------------------------------------------------


def order_changes(spark: SparkSession, folder: str) -> DataFrame:
    return BronzeFolder(spark, folder).table("ops_order_changes")


def cdc_merge_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of operational orders rebuilt from the change feed."""
    return publish(cdc.merge_orders(order_changes(spark, folder)), OPS, "orders")


def cdc_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Operational orders as they stood on 2025-07-01 00:00 UTC."""
    return cdc.state_as_of(order_changes(spark, folder))


def cdc_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of each operational order with validity intervals."""
    return publish(cdc.order_history(order_changes(spark, folder)), OPS, "order_history")


def cdc_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and mean durations of status transitions of operational orders."""
    return cdc.status_transitions(order_changes(spark, folder))


def cdc_capture_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly change-capture health: changes, redeliveries and lag."""
    return cdc.capture_lag(order_changes(spark, folder))


# Storage, SQL and incremental loads -----------------------------------------

#: Default ad-hoc statement: landed orders per normalised status.
ADHOC_DEFAULT_SQL = (
    "SELECT lower(trim(order_status)) AS order_status, count(*) AS orders "
    "FROM bronze_orders GROUP BY lower(trim(order_status))"
)


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register bronze_*, silver_* and gold_* temporary views over a folder's landed tables."""
    bronze = BronzeFolder(spark, folder)
    s = silver_of(spark, folder)
    names = []
    for e in ENTITIES:
        bronze[e].createOrReplaceTempView(f"bronze_{e}")
        s.table(e).createOrReplaceTempView(f"silver_{e}")
        names += [f"bronze_{e}", f"silver_{e}"]
    for name, df in gold.build_marts(s).items():
        df.createOrReplaceTempView(f"gold_{name}")
        names.append(f"gold_{name}")
    return names


def adhoc_sql(spark: SparkSession, folder: str, text: str = ADHOC_DEFAULT_SQL) -> DataFrame:
    """Run a user's SQL text against the bronze, silver and gold tables of a folder."""
    register_views(spark, folder)
    return spark.sql(text)


def csv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export bronze products as headered CSV below the shared folder and read it back as text."""
    data = BronzeFolder(spark, folder)["products"].select(*CONTRACTS["products"].columns)
    path = new_work_dir(spark, "csv-export")
    write_csv(data, path)
    return read_raw_csv(spark, path, CONTRACTS["products"].columns)


def incremental_silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders built from loads up to 2025-01-01, with every later load merged by key."""
    s = silver_of(spark, folder)
    inc = refresh.IncrementalOrders(spark, new_work_dir(spark, "silver-orders"), s.customers)
    return inc.run(s.bronze("orders"))


def incremental_refresh(spark: SparkSession, folder: str, cut: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """What each silver table and mart gained and lost when files loaded after ``cut`` were taken in."""
    bronze = BronzeFolder(spark, folder)
    lake = incremental.IncrementalLake(spark, new_work_dir(spark, "incremental-lake"))
    lake.refresh(lambda e: bronze[e].filter(F.col("_ingestion_timestamp") <= F.lit(cut)))
    return lake.refresh(bronze.__getitem__)


def erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Landed customers after the personal data of all inactive customers was erased from every stored layer."""
    bronze = BronzeFolder(spark, folder)
    store = LakeStore(spark, f"{shared_dir(spark)}/lake")
    for e in ENTITIES:
        store.write(bronze[e], "bronze", e)
    refresh.refresh_silver(store)
    refresh.refresh_gold(store)
    return erasure.erase_customers(store, store.read("silver", "customers").filter("NOT is_active").select("customer_id"))


#: Refresh times whose marts are kept by default, before the latest load.
SNAPSHOT_TIMES = tuple(dt.datetime(year, 1, 1) for year in (2024, 2025, 2026))


def gold_mart_snapshots(spark: SparkSession, folder: str, times: tuple[dt.datetime, ...] = SNAPSHOT_TIMES) -> DataFrame:
    """The rows of all marts as they stood at each refresh time and after the latest load."""
    bronze = BronzeFolder(spark, folder)
    kept = snapshots.MartSnapshots(spark, new_work_dir(spark, "mart-snapshots"))
    latest = max(filter(None, (bronze[e].agg(F.max("_ingestion_timestamp")).first()[0] for e in ENTITIES)), default=None)
    history = snapshots.SilverOverTime(bronze.__getitem__, (*times, *([latest] if latest else [])))
    for time in history.times:
        kept.take(gold.build_marts(history.at(time)), time)
    return kept.all()


# Baskets and identities -----------------------------------------------------


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together in at least three completed orders."""
    s = silver_of(spark, folder)
    return analytics.product_pairs(s.order_items, s.orders)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Product sets in at least 0.1% of completed-order baskets."""
    s = silver_of(spark, folder)
    return analytics.frequent_itemsets(s.order_items, s.orders)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records grouped into persons by shared email or identical name, city and signup."""
    bronze = BronzeFolder(spark, folder)
    return analytics.customer_identity_clusters(conform_rows(bronze["customers"], CUSTOMERS))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Category sequences that at least a tenth of all buying customers follow."""
    s = silver_of(spark, folder, materialize=True)
    return journeys.purchase_sequences(s.order_items, s.orders, s.products)


def delivery_time_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of parcels still undelivered after each number of hours, per carrier."""
    return journeys.delivery_time_survival(silver_of(spark, folder, materialize=True).shipments)


def payment_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a payment method stopped working: at least three failed attempts in a row."""
    return outages.payment_outages(silver_of(spark, folder, materialize=True).payments)


# Models ---------------------------------------------------------------------


def _store_model(spark: SparkSession, trained: models.TrainedModel, purpose: str) -> str:
    path = new_work_dir(spark, purpose)
    trained.model.write().overwrite().save(path)
    return path


def _report(spark: SparkSession, trained: models.TrainedModel, path: str) -> DataFrame:
    return spark.createDataFrame(
        [(path, trained.train_rows, trained.scored_rows, trained.auc)],
        "model_path string, train_rows bigint, scored_rows bigint, held_out_auc double",
    )


def payment_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Failure probability of payment attempts from 2025-07-01 on, learned from earlier attempts."""
    s = silver_of(spark, folder)
    trained = models.payment_failure_model(s.payments, s.orders)
    _store_model(spark, trained, "payment-failure-model")
    return trained.scored


def payment_failure_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where the payment failure model is stored, its training size and held-out ROC AUC."""
    s = silver_of(spark, folder)
    trained = models.payment_failure_model(s.payments, s.orders)
    return _report(spark, trained, _store_model(spark, trained, "payment-failure-model"))


def delivery_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Delay probability of shipments from 2025-07-01 on, learned from earlier shipments."""
    s = silver_of(spark, folder)
    trained = models.delivery_delay_model(s.shipments, s.orders)
    _store_model(spark, trained, "delivery-delay-model")
    return trained.scored


def customer_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a customer places no completed order in the 60 days after 2025-09-01."""
    s = silver_of(spark, folder)
    trained = models.customer_churn_model(s.orders, s.payments, s.shipments)
    _store_model(spark, trained, "customer-churn-model")
    return trained.scored


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten product recommendations per customer from similar customers' purchases (ALS)."""
    s = silver_of(spark, folder)
    return models.product_recommendations(s.order_items, s.orders)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units per category for the four weeks after the last week of order lines."""
    s = silver_of(spark, folder)
    return models.demand_forecast(s.order_items, s.orders, s.products)


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Behavioural customer segments by k-means."""
    s = silver_of(spark, folder)
    return models.customer_segments(s.orders, s.payments, s.shipments)


def customer_lifetime_value(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2025, 3, 1)) -> DataFrame:
    """Orders and revenue expected of each customer in the year from ``as_of`` on."""
    return lifetime_value(gold.completed(silver_of(spark, folder).orders), as_of)
