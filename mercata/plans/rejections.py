"""Rejection accounting: every bronze row that does not become a silver row, and why.

Stages, in pipeline order:

* ``invalid``         - a row test fails; ``rule`` names the first failing column;
* ``superseded``      - valid, but another version won its id (of identical copies one wins);
* ``duplicate_email`` - customers only: another customer won the email;
* ``orphan``          - the parent (or parent-time) test failed;
* ``unreconciled``    - order lines of an order whose line sum differs from its subtotal.

Per table, bronze rows = silver rows + rejection rows. Superseded versions are
the valid rows less one for each winner. Rows are counted by what is reported of them,
so whole rows are shuffled only to choose the winners, and no task ever holds all
versions of one key in one task. Winners are chosen once and stored with only the columns
that later tests look at; only ids with several valid versions are searched for losers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.operators.conform import (
    RAW_ID,
    first_failed_column,
    latest_per_key,
    missing_parent,
    newest_then_lowest,
    reconciled_orders,
    require_parent,
    standardise,
    validate,
)
from mercata.plans import commerce as K
from mercata.plans.contracts import LINEAGE_COLUMNS, EntityContract
from mercata.plans.silver import Silver
from mercata.session import materialize

#: What the tests after the choice of a winner look at, beside its id and lineage.
TESTED = {
    "customers": ("email",),
    "products": (),
    "orders": ("customer_id", "order_timestamp", "order_status", "subtotal_amount"),
    "order_items": ("order_id", "product_id", "line_total"),
    "payments": ("order_id", "payment_timestamp"),
    "shipments": ("order_id", "shipment_timestamp"),
}

OUTPUT = ["table_name", "record_id", "_source_file", "_ingestion_timestamp", "stage", "rule"]


def _as_rejection(df: DataFrame, entity: str, stage: str | Column, rule: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(entity).alias("table_name"),
        F.col(RAW_ID).alias("record_id"),
        "_source_file",
        "_ingestion_timestamp",
        F.lit(stage).alias("stage"),
        (rule if rule is not None else F.lit(None).cast("string")).alias("rule"),
    )


def _superseded(valid: DataFrame, winners: DataFrame, *more: str) -> DataFrame:
    """Valid rows that lost their key: all but one row for each winner, told by raw id, lineage and ``more`` alone."""
    told = [RAW_ID, *LINEAGE_COLUMNS, *more]
    return valid.select(*told).exceptAll(winners.select(*told))


def _invalid_or_superseded(rows: DataFrame, winners: DataFrame, contract: EntityContract) -> DataFrame:
    """Standardised rows that fail a row test, with its ``rule``, or lost their key.

    Landed rows are read once for both, and valid rows of an id that has no other version are left out early.
    """
    told = rows.select(contract.key, RAW_ID, *LINEAGE_COLUMNS, first_failed_column(contract).alias("rule"))
    contested = winners.filter("_versions > 1").withColumn("rule", F.lit(None).cast("string"))
    ids = contested.select(contract.key, F.lit(True).alias("_contested"))
    lost = told.join(ids, contract.key, "left").filter("rule is not null or _contested")
    return _superseded(lost, contested, "rule")


class TracedSilver(Silver):
    """Silver tables, as far as later tests look at them, that also show which rows they were chosen from."""

    def __init__(self, silver: Silver):
        super().__init__(silver.bronze, materialize=silver.materialize)
        self._traced: dict[str, tuple[DataFrame, DataFrame]] = {}

    def traced(self, entity: str) -> tuple[DataFrame, DataFrame]:
        """All standardised rows, and the winners among them with the number of their ``_versions``; both with their raw id."""
        if entity not in self._traced:
            contract = K.CONTRACTS[entity]
            rows = standardise(self.bronze(entity), contract, keep_raw_id=True)
            winners = latest_per_key(validate(rows, contract), contract.key, versions="_versions")
            winners = winners.select(contract.key, *TESTED[entity], *LINEAGE_COLUMNS, RAW_ID, "_versions")
            if entity == "order_items":  # asked by several tests, so it is looked up once
                known = self.products.select("product_id", F.lit(True).alias("_known"))
                winners = winners.join(known, "product_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
            if self.materialize:
                winners = materialize(winners, f"winners-{entity}")
            self._traced[entity] = rows, winners
        return self._traced[entity]

    def winners(self, entity: str) -> DataFrame:
        return self.traced(entity)[1].drop(RAW_ID, "_versions")


def entity_rejections(contract: EntityContract, silver: TracedSilver) -> DataFrame:
    """Rejections of one entity's bronze rows against the silver tables of ``silver``."""
    entity, key = contract.entity, contract.key
    std, winners = silver.traced(entity)
    stage = F.when(F.col("rule").isNull(), "superseded").otherwise("invalid")
    out = [_as_rejection(_invalid_or_superseded(std, winners, contract), entity, stage, F.col("rule"))]

    if entity == "customers":
        kept = newest_then_lowest(winners, "email", "_ingestion_timestamp", "customer_id")
        lost = winners.join(kept.select(key), key, "left_anti")
        out.append(_as_rejection(lost, entity, "duplicate_email"))
    elif entity == "orders":
        orphans = missing_parent(winners, silver.customers.select("customer_id"), "customer_id")
        out.append(_as_rejection(orphans, entity, "orphan"))
    elif entity == "order_items":
        orders, of_product = silver.orders, winners.filter("_known")
        known = require_parent(of_product, orders.select("order_id"), "order_id")
        orphans = winners.filter("not _known").unionByName(missing_parent(of_product, orders.select("order_id"), "order_id"))
        out.append(_as_rejection(orphans, entity, "orphan"))
        unreconciled = missing_parent(known, reconciled_orders(known, orders), "order_id")
        out.append(_as_rejection(unreconciled, entity, "unreconciled"))
    elif entity == "payments":
        orphans = missing_parent(
            winners,
            silver.orders.select("order_id", "order_timestamp"),
            "order_id",
            lambda c, p: c("payment_timestamp") >= p("order_timestamp"),
        )
        out.append(_as_rejection(orphans, entity, "orphan"))
    elif entity == "shipments":
        live = silver.orders.filter(F.col("order_status") != "cancelled").select(
            "order_id", "order_timestamp"
        )
        orphans = missing_parent(
            winners, live, "order_id", lambda c, p: c("shipment_timestamp") >= p("order_timestamp")
        )
        out.append(_as_rejection(orphans, entity, "orphan"))

    result = out[0]
    for f in out[1:]:
        result = result.unionByName(f)
    return result


def silver_rejections(silver: Silver) -> DataFrame:
    """Rejections of all six entities."""
    traced = TracedSilver(silver)
    frames = [entity_rejections(K.CONTRACTS[e], traced) for e in K.ENTITIES]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result.select(*OUTPUT)


def summary(rejected: DataFrame, bronze: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per table, load, stage and rule, with the size of the load and the share rejected.

    A load is all rows of a table with one ingestion time; loads without
    rejections have no row.
    """
    sizes = [
        df.groupBy("_ingestion_timestamp").agg(F.count(F.lit(1)).alias("landed_rows")).select(F.lit(e).alias("_table"), F.col("_ingestion_timestamp").alias("_load"), "landed_rows")
        for e, df in bronze.items()
    ]
    counts = rejected.groupBy("table_name", "_ingestion_timestamp", "stage", "rule").agg(F.count(F.lit(1)).alias("rejected_rows"))
    same = (F.col("table_name") == F.col("_table")) & F.col("_ingestion_timestamp").eqNullSafe(F.col("_load"))
    share = F.round(F.col("rejected_rows") / F.col("landed_rows"), 4).alias("rejected_share")
    return counts.join(reduce(DataFrame.unionByName, sizes), same).select(*counts.columns, "landed_rows", share)
