"""Invariants and brute-force comparisons over the landed test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mercata import jobs
from mercata.operators.ranking import value_ranks
from mercata.plans import analytics, cdc, gold
from mercata.plans import commerce as K
from mercata.plans.rejections import silver_rejections
from mercata.plans.silver import conform_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.fixture(scope="module")
def silver(spark, folder):
    return jobs.silver_of(spark, folder)


def test_silver_keys_unique_and_parents_present(silver):
    for e in K.ENTITIES:
        df = silver.table(e)
        key = K.CONTRACTS[e].key
        assert df.count() == df.select(key).distinct().count(), e
    assert silver.orders.join(silver.customers, "customer_id", "left_anti").count() == 0
    assert silver.order_items.join(silver.orders, "order_id", "left_anti").count() == 0
    assert silver.order_items.join(silver.products, "product_id", "left_anti").count() == 0
    assert silver.customers.groupBy("email").count().filter("count > 1").count() == 0


def test_silver_schema_matches_contract(silver):
    for e in K.ENTITIES:
        df = silver.table(e)
        assert df.columns == K.CONTRACTS[e].output_columns
        types = dict(df.dtypes)
        for f in K.CONTRACTS[e].fields:
            assert types[f.name] == f.dtype, (e, f.name)


def test_reconciled_lines_sum_to_subtotal(silver):
    sums = silver.order_items.groupBy("order_id").agg(F.sum("line_total").alias("s"))
    bad = sums.join(silver.orders, "order_id").filter(F.col("s") != F.col("subtotal_amount"))
    assert bad.count() == 0


def test_mart_totals_agree(silver):
    marts = gold.build_marts(silver)
    def total(df, c):
        return df.agg(F.sum(c)).first()[0] or Decimal(0)

    done = silver.orders.filter("order_status = 'completed'").agg(F.sum("total_amount")).first()[0] or Decimal(0)
    assert total(marts["daily_revenue"], "daily_revenue") == done
    assert total(marts["sales_by_country"], "gross_revenue") == done
    assert total(marts["customer_revenue"], "lifetime_revenue") == done
    psr = marts["payment_success_rate"]
    assert psr.filter("success_count + failed_count + pending_count != attempt_count").count() == 0
    sds = marts["shipment_delivery_summary"]
    assert sds.filter("delivered_count + in_transit_count + delayed_count != shipment_count").count() == 0


def test_rejections_account_for_every_bronze_row(silver):
    rej = silver_rejections(silver).groupBy("table_name").count().collect()
    rejected = {r.table_name: r["count"] for r in rej}
    for e in K.ENTITIES:
        assert silver.bronze(e).count() == silver.table(e).count() + rejected.get(e, 0), e
    invalid_rules = silver_rejections(silver).filter("stage = 'invalid'").select("table_name", "rule").distinct().collect()
    for r in invalid_rules:
        assert r.rule in K.CONTRACTS[r.table_name].columns


def test_results_do_not_depend_on_partitioning(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outs = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outs.append(sorted(map(tuple, jobs.silver_orders(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outs[0] == outs[1]


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def test_value_ranks_brute_force(spark):
    values = [5, 3, 3, 9, 1, 1, 1, 7, None, 3] * 3
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.v: (r._rank, r._n) for r in value_ranks(df, "v", buckets=4).collect()}
    present = [v for v in values if v is not None]
    for v in set(present):
        assert got[v] == (1 + sum(1 for x in present if x < v), len(present))
    desc = {r.v: r._rank for r in value_ranks(df, "v", ascending=False, buckets=3).collect()}
    for v in set(present):
        assert desc[v] == 1 + sum(1 for x in present if x > v)


def test_rfm_brute_force(silver):
    got = {r.customer_id: r for r in analytics.rfm_scores(silver.orders).collect()}
    orders = _pdf(silver.orders.filter("order_status = 'completed'"))
    if orders.empty:
        assert not got
        return
    per = orders.groupby("customer_id").agg(
        last=("order_timestamp", "max"), frequency=("order_id", "count"), monetary=("total_amount", "sum")
    )
    per["recency"] = [(dt.date(2026, 3, 2) - t.date()).days for t in per["last"]]
    n = len(per)

    def score(series, worse_is_larger):
        out = {}
        for cid, v in series.items():
            worse = sum(1 for x in series.values if (x > v if worse_is_larger else x < v))
            out[cid] = 1 + math.floor(5 * worse / n)
        return out

    r, f, m = score(per["recency"], True), score(per["frequency"], False), score(per["monetary"], False)
    assert set(got) == set(per.index)
    for cid in per.index:
        assert (got[cid].r_score, got[cid].f_score, got[cid].m_score) == (r[cid], f[cid], m[cid]), cid
        assert got[cid].rfm == r[cid] * 100 + f[cid] * 10 + m[cid]


def test_repeat_purchase_intervals_brute_force(silver):
    got = {r.order_id: r for r in analytics.repeat_purchase_intervals(silver.orders).collect()}
    orders = _pdf(silver.orders.filter("order_status = 'completed'"))
    expected = {}
    for cid, grp in orders.groupby("customer_id"):
        seq = sorted(zip(grp["order_timestamp"], grp["order_id"]))
        for i in range(1, len(seq)):
            gap = (seq[i][0] - seq[i - 1][0]).total_seconds() / 3600
            expected[seq[i][1]] = (cid, seq[i - 1][1], i + 1, gap)
    assert set(got) == set(expected)
    for oid, (cid, prev, pos, gap) in expected.items():
        g = got[oid]
        assert (g.customer_id, g.previous_order_id, g.order_number) == (cid, prev, pos)
        assert abs(g.gap_hours - gap) < 1e-9


def test_running_revenue_and_anomalies(silver):
    daily = gold.daily_revenue(silver.orders)
    series = analytics.daily_series(daily)
    p = _pdf(series).sort_values(["currency", "order_date"])
    for cur, grp in p.groupby("currency"):
        days = list(grp["order_date"])
        assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))]
        assert grp["cumulative_revenue"].iloc[-1] == sum(grp["day_revenue"])
        vals = list(grp["day_revenue"])
        for i, t7 in enumerate(grp["trailing_7d_revenue"]):
            assert t7 == sum(vals[max(0, i - 6) : i + 1])
    anomalies = _pdf(analytics.daily_revenue_anomalies(series))
    for _, row in anomalies.head(50).iterrows():
        grp = p[p.currency == row.currency].reset_index(drop=True)
        i = grp.index[grp.order_date == row.order_date][0]
        window = [float(x) for x in grp.day_revenue[i - 28 : i]]
        mean = sum(window) / 28
        std = math.sqrt(sum((x - mean) ** 2 for x in window) / 28)
        assert abs(row.baseline_mean - mean) < 1e-6 and abs(row.baseline_std - std) < 1e-6


def test_product_pairs_brute_force(silver):
    got = {(r.product_a, r.product_b): r for r in analytics.product_pairs(silver.order_items, silver.orders, 2).collect()}
    lines = _pdf(silver.order_items.join(silver.orders.filter("order_status='completed'").select("order_id"), "order_id"))
    baskets = lines.groupby("order_id")["product_id"].apply(lambda s: sorted(set(s))).tolist()
    n = len(baskets)
    holding = defaultdict(int)
    pairs = defaultdict(int)
    for b in baskets:
        for p in b:
            holding[p] += 1
        for a, c in combinations(b, 2):
            pairs[(a, c)] += 1
    expected = {k: v for k, v in pairs.items() if v >= 2}
    assert set(got) == set(expected)
    for (a, b), cnt in expected.items():
        r = got[(a, b)]
        assert r.order_count == cnt
        assert abs(r.support - cnt / n) < 1e-12
        assert abs(r.confidence_a_b - cnt / holding[a]) < 1e-12
        assert abs(r.lift - cnt * n / (holding[a] * holding[b])) < 1e-9


def test_frequent_itemsets_brute_force(silver):
    items = analytics.completed_baskets(silver.order_items, silver.orders)
    got = {tuple(r["items"]): r.order_count for r in analytics.frequent_itemsets(silver.order_items, silver.orders, 0.01).collect()}
    baskets = [set(x) for x in _pdf(items).groupby("basket")["item"].apply(list)]
    need = math.ceil(0.01 * len(baskets))
    universe = sorted({i for b in baskets for i in b})
    expected = {}
    frontier = [(i,) for i in universe]
    while frontier:
        nxt = []
        for s in frontier:
            cnt = sum(1 for b in baskets if set(s) <= b)
            if cnt >= need:
                expected[s] = cnt
                nxt += [s + (i,) for i in universe if i > s[-1]]
        frontier = nxt
    assert got == expected


def test_identity_clusters_brute_force(spark, silver):
    per_id = conform_rows(silver.bronze("customers"), K.CUSTOMERS)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in analytics.customer_identity_clusters(per_id).collect()}
    rows = per_id.collect()
    parent = {r.customer_id: r.customer_id for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for a, b in combinations(rows, 2):
        same_email = a.email and a.email == b.email
        same_person = all(getattr(a, c) is not None and getattr(a, c) == getattr(b, c) for c in ("first_name", "last_name", "city", "signup_date"))
        if same_email or same_person:
            union(a.customer_id, b.customer_id)
    sizes = defaultdict(int)
    for cid in parent:
        sizes[find(cid)] += 1
    assert got == {cid: (find(cid), sizes[find(cid)]) for cid in parent}


def test_cdc_against_brute_force(spark, folder):
    feed = jobs.order_changes(spark, folder)
    rows = feed.collect()
    last = {}
    for r in rows:
        if r.order_id not in last or r.lsn > last[r.order_id].lsn:
            last[r.order_id] = r
    expected = {k: v.lsn for k, v in last.items() if v.op != "d"}
    got = {r.order_id: r.last_lsn for r in cdc.merge_orders(feed).collect()}
    assert got == expected
    future = cdc.state_as_of(feed, dt.datetime(2100, 1, 1))
    assert {r.order_id: r.last_lsn for r in future.collect()} == expected
    hist = _pdf(cdc.order_history(feed))
    assert not hist.duplicated(["order_id", "lsn"]).any()
    assert (hist.groupby("order_id").is_current.sum() <= 1).all()
    deleted = {k for k, v in last.items() if v.op == "d"}
    assert not hist[hist.order_id.isin(deleted) & hist.is_current].shape[0]


def test_as_of_join_brute_force(silver):
    got = {r.shipment_id: r for r in analytics.shipments_before_payment(silver.shipments, silver.payments).collect()}
    pays = _pdf(silver.payments)
    ships = _pdf(silver.shipments)
    assert set(got) == set(ships.shipment_id)
    for _, s in ships.iterrows():
        cand = pays[(pays.order_id == s.order_id) & (pays.payment_timestamp <= s.shipment_timestamp)]
        g = got[s.shipment_id]
        if cand.empty:
            assert g.asof_payment_id is None and g.paid_before_ship is False
        else:
            best = max(zip(cand.payment_timestamp, cand.payment_id, cand.payment_status))
            assert (g.asof_payment_id, g.asof_status) == (best[1], best[2])
            assert g.paid_before_ship == bool((cand.payment_status == "paid").any())


def test_approximations_within_bounds(silver):
    for r in analytics.approx_daily_distinct_customers(silver.orders).collect():
        assert r.approx_customers <= r.exact_orders
    exact = (
        silver.orders.filter("order_status='completed'")
        .groupBy(F.to_date("order_timestamp").alias("order_date"), "currency")
        .agg(F.count_distinct("customer_id").alias("d"))
    )
    joined = analytics.approx_daily_distinct_customers(silver.orders).join(exact, ["order_date", "currency"])
    assert joined.filter(F.abs(F.col("approx_customers") - F.col("d")) > F.col("d") * 0.05).count() == 0
    lines = silver.order_items.count()
    hitters = {r.product_id: r.approx_lines for r in analytics.heavy_hitter_products(silver.order_items).collect()}
    counts = {r.product_id: r["count"] for r in silver.order_items.groupBy("product_id").count().collect()}
    for p, c in counts.items():
        if c >= 0.01 * lines:
            assert p in hitters and abs(hitters[p] - c) <= 0.001 * lines
    for p in hitters:
        assert counts[p] >= 0.009 * lines
    q = analytics.approx_delivery_hours_quantiles(silver.shipments).collect()
    for r in q:
        assert r.p50_hours <= r.p90_hours <= r.p99_hours
