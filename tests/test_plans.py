"""Physical plan shape of the core jobs: native expressions, no cartesian products, early limits, pruned scans."""

from __future__ import annotations

import re

import pytest

from mercata import jobs
from mercata.plans import commerce as K
from mercata.plans.silver import conform_rows
from mercata.sources.bronze import read_bronze

CORE = [
    "silver_customers", "silver_orders", "silver_order_items", "silver_payments", "silver_shipments",
    "daily_revenue", "sales_by_country", "top_products", "customer_revenue", "payment_success_rate",
    "shipment_delivery_summary", "monthly_revenue_rollup", "category_country_cube", "order_payment_reconciliation",
    "shipments_before_payment", "repeat_purchase_intervals", "cdc_merge_orders", "cdc_order_history",
]


@pytest.fixture(autouse=True)
def unpublished(monkeypatch):
    """Jobs return the plan that they would store."""
    monkeypatch.setattr(jobs, "publish", lambda df, layer, name: df)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_cartesian(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan, (name, op)


def test_global_rank_limits_before_single_partition(spark, sf_small):
    plan = _plan(jobs.top_products(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.cdc_capture_lag(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("after" not in s.split("ReadSchema")[-1] for s in scans)


def test_landed_text_is_parsed_once(spark, sf_small):
    bronze = read_bronze(spark, sf_small, "order_items")
    plan = _plan(conform_rows(bronze, K.ORDER_ITEMS))
    for column in K.ORDER_ITEMS.columns:
        assert len(re.findall(rf"\btrim\({column}#", plan)) == 1, column
