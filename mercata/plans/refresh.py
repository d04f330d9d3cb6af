"""Refreshing the lake: land raw files, conform silver, publish gold, in dependency order.

``full_refresh`` rebuilds the bronze, silver and gold tables of a
``LakeStore`` in one session. Each layer reads the *stored* layer below it,
so every table's lineage starts at a stored table and a failed run can be
resumed layer by layer. Tables are written parents first, and those that don't
depend on each other side by side; the run stops at the first failure, leaving
earlier tables replaced, and a rerun rebuilds the same tables and counts.

``IncrementalOrders`` keeps silver orders current by merging newly landed
bronze batches instead of rebuilding the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.operators.conform import latest_per_key, standardise, validate
from mercata.plans import commerce as K
from mercata.plans import gold, silver
from mercata.session import path_exists
from mercata.sources.csv import land_csv
from mercata.sources.store import LAYERS, LakeStore

REFRESH_LAYERS = (*LAYERS, "all")
COUNT_SCHEMA = "layer string, table_name string, row_count bigint"


#: Silver tables in the order in which they are written; those of a group don't depend on each other.
SILVER_GROUPS = (("customers", "products"), ("orders",), ("order_items", "payments", "shipments"))


def _write(store: LakeStore, layer: str, tables: dict[str, Callable[[], DataFrame]]) -> list[tuple[str, str, int]]:
    return [(layer, name, rows) for name, rows in store.write_together(layer, tables).items()]


def refresh_bronze(spark: SparkSession, store: LakeStore, raw_dir: str, load_time: dt.datetime | None = None):
    """Land each entity's CSV folder ``<raw_dir>/<entity>/`` into ``bronze.<entity>``."""

    def landed(entity: str) -> DataFrame:
        return land_csv(spark, f"{raw_dir.rstrip('/')}/{entity}", K.CONTRACTS[entity].columns, load_time)

    return _write(store, "bronze", {entity: partial(landed, entity) for entity in K.ENTITIES})


def refresh_silver(store: LakeStore):
    """Conform stored bronze into silver, parents first, each child reading stored parents."""

    def b(entity: str) -> DataFrame:
        return store.read("bronze", entity)

    def s(entity: str) -> DataFrame:
        return store.read("silver", entity)

    builders = {
        "customers": lambda: silver.silver_customers(b("customers")),
        "products": lambda: silver.silver_products(b("products")),
        "orders": lambda: silver.silver_orders(b("orders"), s("customers")),
        "order_items": lambda: silver.silver_order_items(b("order_items"), s("orders"), s("products")),
        "payments": lambda: silver.silver_payments(b("payments"), s("orders")),
        "shipments": lambda: silver.silver_shipments(b("shipments"), s("orders")),
    }
    out = []
    for group in SILVER_GROUPS:
        out += _write(store, "silver", {entity: builders[entity] for entity in group})
    return out


class StoredSilver:
    """The silver tables of a store, in the shape the mart builders expect."""

    def __init__(self, store: LakeStore):
        for entity in K.ENTITIES:
            setattr(self, entity, store.read("silver", entity))


def refresh_gold(store: LakeStore, run_time: dt.datetime | None = None):
    """Publish the six marts from stored silver."""
    marts = gold.build_marts(StoredSilver(store), run_time)
    return _write(store, "gold", {name: partial(lambda df: df, df) for name, df in marts.items()})


def full_refresh(
    spark: SparkSession,
    store: LakeStore,
    raw_dir: str,
    layer: str = "all",
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild one layer (reading the stored layer below) or all three; report rows per table."""
    if layer not in REFRESH_LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {REFRESH_LAYERS}")
    counts = []
    if layer in ("bronze", "all"):
        counts += refresh_bronze(spark, store, raw_dir, load_time)
    if layer in ("silver", "all"):
        counts += refresh_silver(store)
    if layer in ("gold", "all"):
        counts += refresh_gold(store, load_time)
    return spark.createDataFrame(counts, COUNT_SCHEMA)


class IncrementalOrders:
    """Silver orders kept current by merging bronze loads by key.

    The stored table is a Parquet table with one partition per load, which
    holds the load's valid winner of every order it brought. Merging a load writes its own
    partition only, and merging it again replaces that partition with the same
    rows. The current table is the newest winner of each key whose customer is known by
    then, so orders that landed before their customer come in with it.

    A write appears as a whole when its job commits, so after a stop the
    next run goes on from what was stored.
    """

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.customers = customers
        self.schema = f"{K.ORDERS.ddl()}, load bigint"

    def stored(self) -> DataFrame:
        """All stored winners, by ``load`` (microseconds since the epoch)."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.root)

    def current(self) -> DataFrame:
        """The newest valid version of every order of a known customer.

        A load holds an order once, so there is next to nothing to combine before the versions of an order meet;
        trying it would sort all that a task reads.
        """
        versions = self.stored().drop("load").repartition(K.ORDERS.key)
        return silver.with_customer(latest_per_key(versions, K.ORDERS.key), self.customers)

    def merge(self, loads: DataFrame, first: int = 0) -> None:
        """Store bronze rows, each load in its own partition; times up to ``first`` are one load."""
        load = F.greatest(F.unix_micros("_ingestion_timestamp"), F.lit(first))
        valid = validate(standardise(loads, K.ORDERS), K.ORDERS).withColumn("load", load)
        winners = latest_per_key(valid, [K.ORDERS.key, "load"])
        (
            winners.select(*K.ORDERS.output_columns, "load")
            .hint("rebalance", "load")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load")
            .parquet(self.root)
        )

    def run(self, bronze: DataFrame, cut: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
        """Store every load that is not stored yet, and return the current table.

        In the first run, all rows up to ``cut`` are one load; all others form one load per
        ``_ingestion_timestamp``. Later runs take in whatever is not stored, loads with an
        older time than stored ones included. Pending loads are written by one job.
        """
        taken = self.stored().select("_ingestion_timestamp").distinct()
        if taken.isEmpty():
            self.merge(bronze, int(cut.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000))
        else:
            self.merge(bronze.join(taken, "_ingestion_timestamp", "left_anti").select(*bronze.columns))
        return self.current()


def ingest_bronze(
    spark: SparkSession,
    store: LakeStore,
    raw_path: str,
    entity: str,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Land one entity's raw CSV files into ``bronze.<entity>``, wholly replacing it."""
    df = land_csv(spark, raw_path, K.CONTRACTS[entity].columns, load_time)
    return store.write(df, "bronze", entity)
