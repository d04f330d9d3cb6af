"""Continuous upsert of the order change feed into a current-state table.

Per order the table keeps its change with the greatest lsn, deletes
included, so a redelivered copy or an older change arriving late never
overrides a newer one and cannot revive a deleted order. The current orders
are the table's non-delete rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mercata.plans.cdc import current_state, last_changes
from mercata.streaming.upsert import KeyedTable

CHANGE_COLUMNS = ("order_id", "lsn", "op", "commit_ts", "after")


def start_order_upsert(
    spark: SparkSession,
    changes: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> tuple[KeyedTable, StreamingQuery]:
    """Apply a stream of order changes to a current-state table."""
    table = KeyedTable(spark, root, "order_id", ("lsn",))
    query = table.start(changes.select(*CHANGE_COLUMNS), checkpoint, available_now)
    return table, query


def current_orders(table: KeyedTable) -> DataFrame:
    """Orders whose newest applied change is not a delete."""
    return current_state(last_changes(table.current()))
