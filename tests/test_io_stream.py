"""Storage, refresh, incremental merge and streaming, on small tables built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import threading
from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mercata.plans import commerce as K
from mercata.plans.refresh import IncrementalOrders, full_refresh
from mercata.plans.silver import silver_customers, silver_orders
from mercata.sources.csv import base_name, land_csv, read_raw_csv, write_csv
from mercata.sources.store import LakeStore
from mercata.streaming import commerce as S
from mercata.streaming.cdc import current_orders, start_order_upsert
from mercata.streaming.ingest import csv_landing_stream, start_bronze_append

from .conftest import bronze_frame
from .test_golden import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, SHIPMENTS


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


TRICKY = [
    ("PROD000001", 'Lamp "tall", brass', "Home", " spaced ", "Ñandú & Co", "10.5", "6", "2023-01-01 00:00:00", "True"),
    ("PROD000002", "x" * 700, "Toys", "", None, "1,000", "NaN", "2023-01-01T00:00:00Z", "maybe"),
    ("PROD000002", "x" * 700, "Toys", "", None, "1,000", "NaN", "2023-01-01T00:00:00Z", "maybe"),
    ("PROD000003", "back\\slash 'quote'", None, "Décor", "Acme", "  7 ", "3", None, "0"),
]


def test_csv_roundtrip_keeps_values(spark, workdir):
    cols = K.PRODUCTS.columns
    df = spark.createDataFrame(TRICKY, ", ".join(f"{c} string" for c in cols))
    write_csv(df, f"{workdir}/out")
    back = read_raw_csv(spark, f"{workdir}/out", cols)
    def norm(rows):
        return sorted(tuple(None if v == "" else v for v in r) for r in rows)

    assert norm(back.collect()) == norm(df.collect())


def test_landing_adds_lineage_and_fails_on_missing_path(spark, workdir):
    cols = K.PRODUCTS.columns
    os.makedirs(f"{workdir}/raw")
    with open(f"{workdir}/raw/products_20240101_n000.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(cols) + "\n")
        fh.write('PROD000009,"A, ""b""",Home,Decor, Acme ,10,6,2023-01-01 00:00:00,True\n')
    t = dt.datetime(2026, 3, 2)
    rows = land_csv(spark, f"{workdir}/raw", cols, t).select("*", base_name("_source_file").alias("b")).collect()
    assert len(rows) == 1
    assert rows[0].product_name == 'A, "b"' and rows[0].brand == " Acme "
    assert rows[0]._ingestion_timestamp == t and rows[0].b == "products_20240101_n000.csv"
    with pytest.raises(AnalysisException):
        land_csv(spark, f"{workdir}/nowhere", cols).count()


def _write_raw(spark, root, entity, rows):
    cols = K.CONTRACTS[entity].columns
    write_csv(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)), f"{root}/{entity}")


def test_store_and_full_refresh(spark, workdir):
    raw = f"{workdir}/raw"
    for entity, rows in [
        ("customers", CUSTOMERS), ("products", PRODUCTS), ("orders", ORDERS),
        ("order_items", ORDER_ITEMS), ("payments", PAYMENTS), ("shipments", SHIPMENTS),
    ]:
        _write_raw(spark, raw, entity, rows)
    store = LakeStore(spark, f"{workdir}/lake")
    counts = {(r.layer, r.table_name): r.row_count for r in full_refresh(spark, store, raw).collect()}
    assert len(counts) == 18
    assert counts[("bronze", "orders")] == 5 and counts[("silver", "orders")] == 4
    assert counts[("silver", "order_items")] == 4 and counts[("gold", "daily_revenue")] == 2
    listed = {(r.layer, r.table_name) for r in store.list_tables().collect()}
    assert set(counts) <= listed
    total = store.sql("SELECT sum(daily_revenue) FROM gold.daily_revenue").first()[0]
    assert str(total) == "116.19"
    again = {(r.layer, r.table_name): r.row_count for r in full_refresh(spark, store, raw, "silver").collect()}
    assert again == {k: v for k, v in counts.items() if k[0] == "silver"}
    with pytest.raises(ValueError):
        store.read("platinum", "orders")
    with pytest.raises(ValueError):
        full_refresh(spark, store, raw, "platinum")


def test_tables_written_side_by_side_change_in_order_up_to_a_failure(spark, workdir):
    store = LakeStore(spark, f"{workdir}/together")
    names = ("customers", "products", "orders")
    before = {name: store.write(spark.range(1), "bronze", name).count() for name in names}
    meet = threading.Barrier(len(names), timeout=60)

    def table(rows):
        meet.wait()
        if rows is None:
            raise ValueError("unreadable")
        return spark.range(rows)

    with pytest.raises(ValueError, match="unreadable"):
        store.write_together("bronze", {name: partial(table, rows) for name, rows in zip(names, (2, None, 3))})
    assert {name: store.read("bronze", name).count() for name in names} == {**before, "customers": 2}
    assert store.write_together("bronze", {name: partial(table, 4) for name in names}) == dict.fromkeys(names, 4)


def _load(data, day, n=0):
    return (data, dt.datetime(2024, 1, day, 1), f"s3a://x/orders_202401{day:02d}_n{n:03d}.csv")


def test_incremental_orders_match_full_build_and_are_idempotent(spark, workdir):
    customers = silver_customers(bronze_frame(spark, "customers", CUSTOMERS))
    o1, o2, o3, o4, o5 = ORDERS
    pending = (o1[0], *o1[1:3], "pending", *o1[4:])
    rows = [
        _load(pending, 1),
        _load(o2, 1),
        _load(o1, 3),
        _load((o2[0], *o2[1:4], "EUR", *o2[5:]), 4),
        _load((o4[0], "CUST000003", *o4[2:]), 5),
        _load(o4, 2),
        _load(o3, 6),
        _load(o5, 6, 1),
    ]
    bronze = bronze_frame(spark, "orders", rows)
    inc = IncrementalOrders(spark, f"{workdir}/inc", customers)
    got = inc.run(bronze, cut=dt.datetime(2024, 1, 2, 12))
    expected = silver_orders(bronze, customers)
    def key(df):
        return sorted(map(tuple, df.select(*K.ORDERS.output_columns).collect()))

    assert key(got) == key(expected)
    stored = sorted(map(tuple, inc.stored().collect()), key=repr)
    assert {r.load for r in inc.stored().select("load").distinct().collect()} == {
        int(dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc).timestamp() * 1_000_000) for day, hour in ((2, 12), (3, 1), (5, 1), (6, 1))
    }
    assert key(inc.run(bronze)) == key(expected)
    inc.merge(bronze.filter(F.dayofmonth("_ingestion_timestamp") == 6))
    assert key(inc.current()) == key(expected)
    assert sorted(map(tuple, inc.stored().collect()), key=repr) == stored


def test_incremental_orders_resume_where_they_stopped(spark, workdir):
    customers = silver_customers(bronze_frame(spark, "customers", CUSTOMERS))
    bronze = bronze_frame(spark, "orders", [_load(o, day) for day, o in enumerate(ORDERS, 1)])
    cut = dt.datetime(2024, 1, 1, 12)
    IncrementalOrders(spark, f"{workdir}/resumed", customers).run(bronze.filter(F.dayofmonth("_ingestion_timestamp") < 4), cut)
    got = IncrementalOrders(spark, f"{workdir}/resumed", customers).run(bronze, cut)
    expected = silver_orders(bronze, customers).select(*K.ORDERS.output_columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_current_orders_are_read_without_sorting_each_file(spark, workdir):
    customers = silver_customers(bronze_frame(spark, "customers", CUSTOMERS))
    inc = IncrementalOrders(spark, f"{workdir}/unsorted", customers)
    plan = inc.run(bronze_frame(spark, "orders", [_load(o, 1) for o in ORDERS]))._jdf.queryExecution().executedPlan().toString()
    above = plan.split("FileScan parquet [order_id")[0]
    steps = [line for line in above.splitlines() if "Exchange" in line or "Aggregate" in line]
    assert "Exchange" in steps[-1]


def test_incremental_orders_take_in_late_loads_and_late_customers(spark, workdir):
    customers = silver_customers(bronze_frame(spark, "customers", CUSTOMERS))
    bronze = bronze_frame(spark, "orders", [_load(o, day) for day, o in enumerate(ORDERS, 1)])
    cut = dt.datetime(2024, 1, 2, 12)
    late = F.dayofmonth("_ingestion_timestamp").isin(1, 4)
    IncrementalOrders(spark, f"{workdir}/late", customers.limit(0)).run(bronze.filter(~late), cut)
    got = IncrementalOrders(spark, f"{workdir}/late", customers).run(bronze, cut)
    expected = silver_orders(bronze, customers).select(*K.ORDERS.output_columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_streaming_upsert_survives_restart_and_ignores_old_changes(spark, workdir):
    schema = "lsn bigint, op string, commit_ts timestamp, captured_at timestamp, order_id bigint, " \
        "after struct<customer_id:bigint,order_timestamp:timestamp,status:string,currency:string," \
        "total_amount:decimal(12,2),payment_method:string>"
    t = dt.datetime(2025, 1, 1)

    def change(lsn, op, oid, status=None):
        after = None if op == "d" else (1, t, status, "USD", None, "wallet")
        return (lsn, op, t + dt.timedelta(seconds=lsn), t + dt.timedelta(seconds=lsn + 1), oid, after)

    batches = [
        [change(1, "c", 10, "pending"), change(2, "c", 11, "pending")],
        [change(3, "u", 10, "completed"), change(1, "c", 10, "pending"), change(4, "d", 11)],
        [change(2, "c", 11, "pending"), change(5, "c", 12, "pending")],
    ]
    src = f"{workdir}/src"
    os.makedirs(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    table = None
    for i, rows in enumerate(batches):
        part = f"{workdir}/stage{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(part, f), os.path.join(src, f"b{i}-{f}"))
        table, q = start_order_upsert(spark, stream, f"{workdir}/table", f"{workdir}/ckpt")
        q.awaitTermination()
        q.stop()
    got = {r.order_id: (r.status, r.last_lsn) for r in current_orders(table).collect()}
    assert got == {10: ("completed", 3), 12: ("pending", 5)}


def test_streaming_csv_ingest_takes_each_file_once(spark, workdir):
    cols = K.PAYMENTS.columns
    files = [
        [("PAY00000001", "ORD00000001", "2024-03-01 10:00:00", "paypal", "paid", "1.00", "USD")] * 2,
        [("PAY00000002", "ORD00000002", "2024-03-01 11:00:00", "wallet", "failed", "2.00", "usd ")],
        [("PAY00000003", "ORD00000003", "2024-03-01 12:00:00", "wallet", "paid", "3.00", "USD")],
    ]
    watch = f"{workdir}/watch"
    os.makedirs(watch)
    stream = csv_landing_stream(spark, watch, cols, 1)
    for i, rows in enumerate(files):
        with open(f"{watch}/payments_{i}.csv", "w", encoding="utf-8") as fh:
            fh.write(",".join(cols) + "\n")
            fh.writelines(",".join(r) + "\n" for r in rows)
        q = start_bronze_append(stream, f"{workdir}/bronze", f"{workdir}/ckpt")
        q.awaitTermination()
        q.stop()
    got = spark.read.parquet(f"{workdir}/bronze")
    assert sorted(tuple(r[c] for c in cols) for r in got.collect()) == sorted(r for f in files for r in f)
    per_file = got.groupBy("_source_file").agg(F.count_distinct("_ingestion_timestamp").alias("n")).collect()
    assert len(per_file) == 3 and all(r.n == 1 for r in per_file)


def test_streaming_latest_versions_match_batch_choice(spark, workdir):
    rows = [
        (PAYMENTS[0], dt.datetime(2024, 3, 2), "s3a://x/p1.csv"),
        ((*PAYMENTS[0][:4], "paid", *PAYMENTS[0][5:]), dt.datetime(2024, 3, 5), "s3a://x/p2.csv"),
        ((*PAYMENTS[1][:4], "refunded", *PAYMENTS[1][5:]), dt.datetime(2024, 3, 6), "s3a://x/p3.csv"),
        (PAYMENTS[1], dt.datetime(2024, 3, 2), "s3a://x/p1.csv"),
    ]
    bronze = bronze_frame(spark, "payments", rows)
    src = f"{workdir}/src"
    for i, day in enumerate((2, 5, 6)):
        bronze.filter(F.dayofmonth("_ingestion_timestamp") == day).coalesce(1).write.parquet(f"{src}/{i}")
    watch = f"{workdir}/watch"
    os.makedirs(watch)
    stream = spark.readStream.schema(bronze.schema).parquet(watch)
    for i in range(3):
        for f in os.listdir(f"{src}/{i}"):
            if f.endswith(".parquet"):
                shutil.copyfile(f"{src}/{i}/{f}", f"{watch}/{i}-{f}")
        table, q = S.start_latest_versions(spark, stream, K.PAYMENTS, f"{workdir}/table", f"{workdir}/ckpt")
        q.awaitTermination()
        q.stop()
    got = {(r.window_start, r.payment_method): (r.attempts, r.paid, r.failed) for r in S.hourly_payment_outcomes(table.current()).collect()}
    assert got == {(dt.datetime(2024, 3, 1, 10), "paypal"): (1, 1, 0), (dt.datetime(2024, 3, 1, 11), "paypal"): (1, 1, 0)}
