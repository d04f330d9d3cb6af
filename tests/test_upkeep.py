"""Compaction, erasure, snapshots and capture health, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from mercata.plans import gold
from mercata.plans.cdc import capture_lag
from mercata.plans.commerce import CONTRACTS
from mercata.plans.erasure import erase_customers
from mercata.plans.rejections import TracedSilver, _superseded, silver_rejections
from mercata.plans.silver import Silver
from mercata.plans.snapshots import MartSnapshots, SilverOverTime
from mercata.session import new_work_dir
from mercata.sources.store import LakeStore
from mercata.streaming.capture import CaptureHealth
from mercata.streaming.upsert import KeyedTable
from tests.conftest import bronze_frame


def rows_of(df) -> list[str]:
    return sorted(map(repr, df.collect()))


def test_folded_batches_read_the_same(spark):
    table = KeyedTable(spark, new_work_dir(spark, "fold-test"), "k", ("t",))
    batch = lambda rows: spark.createDataFrame(rows, "k int, t int, v string")
    table.merge_batch(batch([(1, 1, "a"), (2, 5, "b")]), 0)
    table.merge_batch(batch([(1, 2, "c")]), 1)
    table.fold()
    assert rows_of(table.stored()) == rows_of(table.current()) == rows_of(batch([(1, 2, "c"), (2, 5, "b")]))
    table.merge_batch(batch([(1, 2, "c")]), 1)  # replayed
    table.merge_batch(batch([(2, 4, "late"), (3, 1, "d")]), 2)
    want = rows_of(batch([(1, 2, "c"), (2, 5, "b"), (3, 1, "d")]))
    assert rows_of(table.current()) == want
    table.fold()
    assert rows_of(table.current()) == want and table.stored().count() == 3


def test_erased_customers_leave_nothing_personal(spark):
    person = lambda i, mail, active: (i, mail, "Ann", "Lee", "US", "Rome", "2023-01-01", "Premium", active)
    bronze = bronze_frame(
        spark,
        "customers",
        [person(" cust000001 ", "a@b.c", "False"), person("CUST000001", "old@b.c", "x"), person("CUST000001", "old@b.c", "x"),
         person("CUST000002", "a@b.c", "True"), person(None, "a@b.c", "True")],
    )
    silver = spark.createDataFrame([("CUST000001", "a@b.c", "Ann", "Lee", "Rome", 1), ("CUST000003", "c@b.c", "Bo", "Ek", "Oslo", 2)],
                                   "customer_id string, email string, first_name string, last_name string, city string, other int")
    store = LakeStore(spark, new_work_dir(spark, "erase-test"))
    store.write(bronze, "bronze", "customers")
    store.write(silver, "silver", "customers")
    store.write(silver.drop("city").withColumn("lifetime_revenue", F.lit(9)), "gold", "customer_revenue")
    ids = spark.createDataFrame([("CUST000001",), ("cust000001",), (None,)], "customer_id string")
    after = erase_customers(store, ids)
    assert after.columns == bronze.columns and after.count() == 5
    gone = after.filter(F.upper(F.trim("customer_id")) == "CUST000001").select("email", "first_name", "last_name", "city", "country").distinct()
    assert [tuple(r) for r in gone.collect()] == [("erased-cust000001", None, None, None, "US")]
    kept = lambda df: rows_of(df.filter("customer_id is null or customer_id = 'CUST000002'"))
    assert kept(after) == kept(bronze)
    assert {tuple(r) for r in store.read("silver", "customers").collect()} == {
        ("CUST000001", "erased-cust000001", None, None, None, 1), ("CUST000003", "c@b.c", "Bo", "Ek", "Oslo", 2)}
    mart = store.read("gold", "customer_revenue")
    assert {tuple(r) for r in mart.collect()} == {("CUST000001", "erased-cust000001", None, None, 1, 9), ("CUST000003", "c@b.c", "Bo", "Ek", 2, 9)}
    files = mart.inputFiles()
    assert rows_of(erase_customers(store, ids)) == rows_of(after)
    assert store.read("gold", "customer_revenue").inputFiles() == files


def test_a_repeated_refresh_replaces_its_snapshot(spark):
    def marts(n: int):
        keys = [F.lit(None).cast("string").alias(k) for k in gold.MART_KEYS if k != "order_date"]
        rows = spark.range(n).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("order_date"), *keys)
        return {"daily_revenue": rows.withColumns({"order_count": F.lit(1), "_processed_timestamp": F.current_timestamp()})}

    kept = MartSnapshots(spark, new_work_dir(spark, "snapshot-test"))
    for n, day in ((2, 1), (5, 2), (3, 2)):
        kept.take(marts(n), dt.datetime(2024, 2, day))
    counts = {r["refresh_time"]: r["count"] for r in MartSnapshots(spark, kept.tables.root).all().groupBy("refresh_time").count().collect()}
    assert counts == {dt.datetime(2024, 2, 1): 2, dt.datetime(2024, 2, 2): 3}


@pytest.mark.parametrize("parts", [1, 3])
def test_capture_health_does_not_depend_on_batches(spark, parts):
    start = dt.datetime(2025, 1, 1)
    feed = []
    for lsn in range(60):
        commit = start + dt.timedelta(minutes=47 * lsn)
        feed += [(lsn, commit, commit + dt.timedelta(seconds=lsn * 130 % 7000))]
        if lsn % 4 == 0:  # a copy that comes days after its hour was settled
            feed.append((lsn, commit, commit + dt.timedelta(days=3)))
    rows = spark.createDataFrame(feed, "lsn bigint, commit_ts timestamp, captured_at timestamp").orderBy("captured_at").coalesce(1)
    work = new_work_dir(spark, "capture-test")
    health = CaptureHealth(spark, f"{work}/table")
    for part in range(parts):
        rows.filter(F.floor(F.dayofmonth("captured_at") / 2) % parts == part).write.mode("append").parquet(f"{work}/watch")
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/watch")
        health.start(stream, f"{work}/checkpoint").awaitTermination()
    assert rows_of(health.hours()) == rows_of(capture_lag(rows).select(*health.hours().columns))
    assert 0 < health.settled().count() < health.hours().count()


def test_superseded_rows_are_told_by_lineage_alone(spark):
    valid = spark.createDataFrame([("O1", "a", 1, "f"), ("O1", "a", 1, "f"), ("O1", "b", 2, "g")], "order_id string, _raw_id string, _ingestion_timestamp int, _source_file string")
    valid = valid.withColumn("wide", F.repeat("_raw_id", 9))
    lost = _superseded(valid, valid.filter("_raw_id = 'a'").limit(1))
    assert sorted(map(tuple, lost.collect())) == [("a", 1, "f"), ("b", 2, "g")]
    assert "wide" not in lost._jdf.queryExecution().optimizedPlan().toString()


def test_winners_are_stored_with_what_later_tests_look_at(spark):
    # made-up lines: one re-sent, one of an unknown order, one broken
    def line(n, order, price, day):
        return ((f" item0000000{n}", order, "PROD000001", "1", price, "0", "5.00"), dt.datetime(2024, 1, day), f"s3a://zone/order_items_{day}.csv")

    lines = [line(1, "ORD00000001", "5.00", 1), line(1, "ORD00000001", "5.00", 2), line(2, "ORD00000002", "5.00", 1), line(3, "ORD00000001", "4.00", 1)]
    frames = {
        "customers": [("CUST000001", "a@example.com", "A", "B", "US", "C", "2020-01-01", "VIP", "True")],
        "products": [("PROD000001", "Kite", "Toys", "Kites", "Brand", "10.00", "5.00", "2024-01-01 00:00:00", "True")],
        "orders": [("ORD00000001", "CUST000001", "2024-01-01 10:00:00", "completed", "USD", "5.00", "0", "0", "5.00", "paypal")],
        "order_items": lines, "payments": [], "shipments": [],
    }
    silver = Silver({entity: bronze_frame(spark, entity, rows) for entity, rows in frames.items()}.__getitem__)
    winners = TracedSilver(silver).traced("order_items")[1]
    assert {"unit_price", "quantity", "discount_amount"}.isdisjoint(winners.columns)
    assert {(r.order_item_id, r["_versions"]) for r in winners.collect()} == {("ITEM00000001", 2), ("ITEM00000002", 1)}
    got = {(r.record_id, r["_ingestion_timestamp"].day, r.stage, r.rule) for r in silver_rejections(silver).collect()}
    assert got == {(" item00000001", 1, "superseded", None), (" item00000002", 1, "orphan", None), (" item00000003", 1, "invalid", "line_total")}


def test_silver_over_time_reads_landed_rows_once(spark):
    # made-up products: one re-sent with a new name, one landed late, one re-sent twice in a load
    def product(n, name, day):
        return (f"PROD00000{n}", name, "Toys", "Kites", "Brand", "10.00", "5.00", "2024-01-01 00:00:00", "True", dt.datetime(2024, 1, day), f"s3a://zone/products_{day}.csv")

    rows = [product(1, "Old", 1), product(1, "New", 3), product(2, "Late", 5), product(3, "A", 2), product(3, "B", 2), product(3, "C", 9)]
    columns = [*CONTRACTS["products"].columns, "_ingestion_timestamp", "_source_file"]
    bronze = spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp' if c == '_ingestion_timestamp' else 'string'}" for c in columns))
    asked = []
    times = [dt.datetime(2024, 1, day) for day in (6, 2, 4, 4)]
    history = SilverOverTime(lambda entity: asked.append(entity) or bronze, times)
    got = {t.day: sorted(r.product_name for r in history.at(t).products.collect()) for t in history.times}
    assert got == {2: ["B", "Old"], 4: ["B", "New"], 6: ["B", "Late", "New"]}
    assert asked == ["products"]
