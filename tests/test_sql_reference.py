"""Plans against plain SQL statements of the same results, run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from mercata import jobs
from mercata.plans import analytics, audits, cdc, gold, outages, silver
from mercata.plans import commerce as K

CASES = [
    ("cdc_merge_orders", cdc.CURRENT_ORDERS_SQL),
    ("cdc_state_as_of", cdc.ORDERS_AS_OF_SQL),
    ("cdc_order_history", cdc.ORDER_HISTORY_SQL),
    ("cdc_status_transitions", cdc.STATUS_TRANSITIONS_SQL),
    ("cdc_capture_lag", cdc.CAPTURE_LAG_SQL),
    ("bronze_column_profile", audits.BRONZE_COLUMN_PROFILE_SQL),
    ("silver_customers", silver.SILVER_CUSTOMERS_SQL),
    ("silver_orders", silver.SILVER_ORDERS_SQL),
    ("order_status_funnel", analytics.ORDER_STATUS_FUNNEL_SQL),
    ("audit_orders_before_signup", analytics.ORDERS_BEFORE_SIGNUP_SQL),
    ("first_orders_by_month", analytics.FIRST_ORDERS_BY_MONTH_SQL),
    ("repeat_purchase_intervals", analytics.REPEAT_PURCHASE_INTERVALS_SQL),
    ("monthly_revenue_rollup", analytics.MONTHLY_REVENUE_ROLLUP_SQL),
    ("top10_customers", analytics.TOP10_CUSTOMERS_SQL),
    ("silver_products", silver.SILVER_PRODUCTS_SQL),
    ("silver_order_items", silver.SILVER_ORDER_ITEMS_SQL),
    ("silver_payments", silver.SILVER_PAYMENTS_SQL),
    ("silver_shipments", silver.SILVER_SHIPMENTS_SQL),
    ("order_payment_reconciliation", analytics.ORDER_PAYMENT_RECONCILIATION_SQL),
    ("payment_retry_outcomes", analytics.PAYMENT_RETRY_OUTCOMES_SQL),
    ("shipping_country_mismatch", analytics.SHIPPING_COUNTRY_MISMATCH_SQL),
    ("carrier_sla", analytics.CARRIER_SLA_SQL),
    ("category_margin", analytics.CATEGORY_MARGIN_SQL),
    ("top_products_per_category", analytics.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("payment_method_pivot", analytics.PAYMENT_METHOD_PIVOT_SQL),
    ("customer_cohort_retention", analytics.CUSTOMER_COHORT_RETENTION_SQL),
    ("shipments_before_payment", analytics.SHIPMENTS_BEFORE_PAYMENT_SQL),
    ("reprice_orders", analytics.REPRICE_ORDERS_SQL),
    ("running_revenue", analytics.RUNNING_REVENUE_SQL),
    ("audit_orphans", audits.AUDIT_ORPHANS_SQL),
    ("audit_arithmetic", audits.AUDIT_ARITHMETIC_SQL),
    ("audit_subtotals", audits.AUDIT_SUBTOTALS_SQL),
    ("audit_chronology", audits.AUDIT_CHRONOLOGY_SQL),
    ("audit_duplicate_emails", audits.AUDIT_DUPLICATE_EMAILS_SQL),
    ("audit_payment_volume", audits.AUDIT_PAYMENT_VOLUME_SQL),
    ("gold_row_counts", gold.GOLD_ROW_COUNTS_SQL),
    ("gold_null_counts", audits.GOLD_NULL_COUNTS_SQL),
    ("layer_row_reconciliation", audits.LAYER_ROW_RECONCILIATION_SQL),
    ("rfm_scores", analytics.RFM_SCORES_SQL),
    ("category_country_cube", analytics.CATEGORY_COUNTRY_CUBE_SQL),
    ("product_pairs", analytics.PRODUCT_PAIRS_SQL),
    ("approx_heavy_hitter_products", analytics.HEAVY_HITTER_PRODUCTS_SQL),
    ("payment_outages", outages.PAYMENT_OUTAGES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck(sf_small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = ["ops_order_changes"] + [f"bronze_{e}" for e in K.ENTITIES]
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_small, t)}.parquet')")
    return con


@pytest.mark.parametrize("name,sql", CASES)
def test_plan_matches_sql(spark, sf_small, duck, name, sql):
    got = _rows(getattr(jobs, name)(spark, sf_small).collect())
    expected = _rows(duck.execute(sql).fetchall())
    assert got == expected


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_daily_revenue_series_matches_sql_in_order(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    con = duckdb.connect()
    for t in ("bronze_customers", "bronze_orders"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    got = [tuple(r) for r in jobs.daily_revenue_series(spark, folder).collect()]
    assert got == [tuple(r) for r in con.execute(gold.DAILY_REVENUE_SERIES_SQL).fetchall()]
