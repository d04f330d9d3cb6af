"""Streaming commerce views fed by landed bronze rows.

Bronze rows arrive in load order and may re-send a key months after its
event time, so no row may be dropped as late. The streams therefore keep the
newest valid version of every key in a ``KeyedTable`` (the same
version choice as silver: newest load, then greatest source file, then
greatest values), and the hourly or sliding-window results are plain
aggregates over that table. Row tests run on the stream before the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercata.functions import columns as C
from mercata.operators.conform import standardise, validate
from mercata.plans.contracts import LINEAGE_COLUMNS, EntityContract
from mercata.streaming.upsert import KeyedTable, write_batch


def valid_rows(stream: DataFrame, contract: EntityContract) -> DataFrame:
    """Standardised rows that pass the contract's row tests (stateless, so it runs on the stream)."""
    return validate(standardise(stream, contract), contract)


def start_latest_versions(
    spark: SparkSession,
    stream: DataFrame,
    contract: EntityContract,
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> tuple[KeyedTable, StreamingQuery]:
    """Keep the newest valid version of each key of a bronze stream."""
    table = KeyedTable(spark, root, contract.key, LINEAGE_COLUMNS)
    query = table.start(valid_rows(stream, contract), checkpoint, available_now)
    return table, query


def hourly_payment_outcomes(payments: DataFrame) -> DataFrame:
    """Attempts by outcome per UTC hour of payment time and method."""
    return payments.groupBy(
        F.date_trunc("hour", "payment_timestamp").alias("window_start"), "payment_method"
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        C.status_count("payment_status", "paid").alias("paid"),
        C.status_count("payment_status", "failed").alias("failed"),
        C.status_count("payment_status", "pending").alias("pending"),
    )


def hourly_order_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed-order revenue and count per UTC hour of order time, for orders of known customers."""
    known = orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    return (
        known.filter(F.col("order_status") == "completed")
        .groupBy(F.date_trunc("hour", "order_timestamp").alias("window_start"), "currency")
        .agg(C.money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
    )


def carrier_load_sliding(shipments: DataFrame, length: str = "24 hours", step: str = "1 hour") -> DataFrame:
    """Shipments and delayed shipments per carrier over sliding windows of shipment time."""
    w = F.window("shipment_timestamp", length, step)
    return (
        shipments.groupBy(w.alias("_w"), "carrier")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            C.status_count("shipment_status", "delayed").alias("delayed"),
        )
        .select(F.col("_w.start").alias("window_start"), "carrier", "shipments", "delayed")
    )


def start_distinct_rows(stream: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct row of a landed stream once, to one ``batch`` partition per micro-batch.

    Identical copies come from one landed file, and a file is never split
    between micro-batches, so copies always meet in one. No state is kept
    across batches, and a file may land any time late. A micro-batch that runs
    again after a restart replaces its own partition.
    """

    def store(rows: DataFrame, batch: int) -> None:
        write_batch(rows.distinct(), sink_path, batch)

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
