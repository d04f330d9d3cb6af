"""Change-feed processing for operational orders.

The feed holds one row per captured change (``lsn``, ``op``, ``commit_ts``,
``captured_at``, ``order_id``, ``after``); redelivered copies share an lsn.
The last change of an order is the one with the greatest lsn, whatever the
read order, so current state is an arg-max aggregate per order: redelivered
copies and late, older changes cannot win, and the aggregate is combined
map-side. Ordered pairs of changes (history intervals, transitions) come from
the segmented ``sequence_within`` operator, so an order with very many
changes is spread over several tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.operators.ranking import sequence_within

AFTER_FIELDS = ("customer_id", "order_timestamp", "status", "currency", "total_amount", "payment_method")
STATE_COLUMNS = ("order_id", *AFTER_FIELDS, "last_lsn", "updated_at")


def distinct_changes(feed: DataFrame) -> DataFrame:
    """Each change once: copies share (order_id, lsn) and agree on all but ``captured_at``.

    Should two copies disagree, the greatest (op, commit_ts, after) is kept so
    the choice never depends on read order; ``captured_at`` is the earliest.
    """
    return feed.groupBy("order_id", "lsn").agg(
        F.max(F.struct("op", "commit_ts", "after")).alias("_c"),
        F.min("captured_at").alias("captured_at"),
    ).select("lsn", "_c.op", "_c.commit_ts", "order_id", "_c.after", "captured_at")


def last_changes(feed: DataFrame) -> DataFrame:
    """Per order, its change with the greatest lsn (deletes included)."""
    last = F.max(F.struct("lsn", "op", "commit_ts", "after")).alias("_last")
    return feed.groupBy("order_id").agg(last).select(
        "order_id",
        F.col("_last.lsn").alias("last_lsn"),
        F.col("_last.op").alias("op"),
        F.col("_last.commit_ts").alias("updated_at"),
        F.col("_last.after").alias("after"),
    )


def current_state(last: DataFrame) -> DataFrame:
    """Rows of orders whose last change is not a delete, with the after image flattened."""
    return last.filter(F.col("op") != "d").select(
        "order_id",
        *[F.col(f"after.{f}").alias(f) for f in AFTER_FIELDS],
        "last_lsn",
        "updated_at",
    )


def merge_orders(feed: DataFrame) -> DataFrame:
    """Current state of operational orders from the whole change feed."""
    return current_state(last_changes(feed))


def state_as_of(feed: DataFrame, as_of: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Operational orders as they stood at ``as_of`` (changes committed at or before it)."""
    return merge_orders(feed.filter(F.col("commit_ts") <= F.lit(as_of).cast("timestamp")))


#: Width of an lsn segment for ordering an order's changes in parallel pieces
#: (lsn values count nanoseconds of log time, so this is about one day of log).
LSN_SEGMENT = 86_400_000_000_000


def _ordered_changes(changes: DataFrame) -> DataFrame:
    """Changes with their predecessor in lsn order within the order.

    Segments are ranges of lsn, so they follow lsn order whatever the commit
    times say.
    """
    return sequence_within(
        changes,
        "order_id",
        ["lsn"],
        ["lsn", "op", "commit_ts", "status"],
        F.floor(F.col("lsn") / F.lit(LSN_SEGMENT)),
    )


def order_history(feed: DataFrame) -> DataFrame:
    """Type-2 history: one row per non-delete change, valid until the order's next change.

    Each change closes its predecessor; joining those closings back by lsn
    gives ``valid_to`` and whether a delete ended the version.
    """
    changes = distinct_changes(feed).select(
        "lsn", "op", "commit_ts", "order_id", F.col("after.status").alias("status"),
        F.col("after.total_amount").alias("total_amount"),
    )
    seq = _ordered_changes(changes)
    closings = seq.filter(F.col("_prev_lsn").isNotNull()).select(
        "order_id",
        F.col("_prev_lsn").alias("lsn"),
        F.col("commit_ts").alias("valid_to"),
        (F.col("op") == "d").alias("ended_by_delete"),
    )
    return (
        changes.filter(F.col("op") != "d")
        .join(closings, ["order_id", "lsn"], "left")
        .select(
            "order_id",
            "lsn",
            "status",
            "total_amount",
            F.col("commit_ts").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            F.coalesce(F.col("ended_by_delete"), F.lit(False)).alias("ended_by_delete"),
        )
    )


def status_transitions(feed: DataFrame) -> DataFrame:
    """How orders move between statuses (deletes ignored), with mean hours per transition.

    Durations are summed as whole microseconds and divided once, so the mean
    does not depend on the order in which partial sums meet.
    """
    changes = distinct_changes(feed).filter(F.col("op") != "d").select(
        "lsn", "op", "commit_ts", "order_id", F.col("after.status").alias("status")
    )
    pairs = _ordered_changes(changes).filter(F.col("_prev_lsn").isNotNull())
    micros = F.unix_micros("commit_ts") - F.unix_micros("_prev_commit_ts")
    return pairs.groupBy(F.col("_prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("order_id").alias("orders"),
        (F.sum(micros) / F.count(F.lit(1)) / F.lit(3.6e9)).alias("avg_hours"),
    )


def lag_per_change(deliveries: DataFrame) -> DataFrame:
    """Per change and its UTC hour: number of deliveries and their lags, as whole microseconds."""
    lag_us = F.unix_micros("captured_at") - F.unix_micros("commit_ts")
    return deliveries.groupBy(F.date_trunc("hour", "commit_ts").alias("hour"), "lsn").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(lag_us).alias("max_lag"),
        F.sum(lag_us).alias("sum_lag"),
        F.min(lag_us).alias("first_lag"),
    )


def lag_per_hour(changes: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Hourly capture health from one row per change."""
    return changes.groupBy("hour").agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum("rows").cast("bigint").alias("deliveries"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        (F.max("max_lag") / F.lit(1e6)).alias("max_lag_seconds"),
        (F.sum("sum_lag") / F.sum("rows") / F.lit(1e6)).alias("avg_lag_seconds"),
        F.count_if(F.col("first_lag") > late_after_seconds * 1_000_000).alias("late_changes"),
    )


def capture_lag(feed: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC hour of commit: changes, deliveries, redeliveries and capture lag.

    Rows are first combined per lsn (copies share the commit hour), then per
    hour. Lags are summed as whole microseconds and divided once, so the mean
    does not depend on the order in which partial sums meet.
    """
    return lag_per_hour(lag_per_change(feed), late_after_seconds)


# Reference statements of the change-feed results, in plain SQL over a table
# named ops_order_changes, used to test the DataFrame plans above.

_LAST_CHANGE_SQL = """
WITH ranked AS (
  SELECT order_id, lsn, op, commit_ts, after,
         row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC) AS rn
  FROM ops_order_changes{where}
)
SELECT order_id, after.customer_id AS customer_id, after.order_timestamp AS order_timestamp,
       after.status AS status, after.currency AS currency, after.total_amount AS total_amount,
       after.payment_method AS payment_method, lsn AS last_lsn, commit_ts AS updated_at
FROM ranked WHERE rn = 1 AND op <> 'd'
"""

CURRENT_ORDERS_SQL = _LAST_CHANGE_SQL.format(where="")

ORDERS_AS_OF_SQL = _LAST_CHANGE_SQL.format(
    where=" WHERE commit_ts <= TIMESTAMP '2025-07-01 00:00:00'"
)

ORDER_HISTORY_SQL = """
WITH copies AS (
  SELECT order_id, lsn, {'op': op, 'commit_ts': commit_ts, 'after': after} AS c FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, lsn
                                 ORDER BY op DESC, commit_ts DESC, after IS NULL, after DESC) AS rn
    FROM ops_order_changes) WHERE rn = 1
), changes AS (
  SELECT order_id, lsn, c.op AS op, c.commit_ts AS commit_ts, c.after.status AS status,
         c.after.total_amount AS total_amount
  FROM copies
), ordered AS (
  SELECT *, lead(commit_ts) OVER w AS next_ts, lead(op) OVER w AS next_op
  FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY lsn)
)
SELECT order_id, lsn, status, total_amount, commit_ts AS valid_from, next_ts AS valid_to,
       next_ts IS NULL AS is_current, coalesce(next_op = 'd', false) AS ended_by_delete
FROM ordered WHERE op <> 'd'
"""

STATUS_TRANSITIONS_SQL = """
WITH copies AS (
  SELECT order_id, lsn, {'op': op, 'commit_ts': commit_ts, 'after': after} AS c FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, lsn
                                 ORDER BY op DESC, commit_ts DESC, after IS NULL, after DESC) AS rn
    FROM ops_order_changes) WHERE rn = 1
), changes AS (
  SELECT order_id, lsn, c.commit_ts AS commit_ts, c.after.status AS status FROM copies WHERE c.op <> 'd'
), ordered AS (
  SELECT order_id, status, commit_ts,
         lag(status) OVER w AS prev_status, lag(commit_ts) OVER w AS prev_ts, lag(lsn) OVER w AS prev_lsn
  FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY lsn)
)
SELECT prev_status AS from_status, status AS to_status, count(*) AS transitions,
       count(DISTINCT order_id) AS orders,
       CAST(sum(epoch_us(commit_ts) - epoch_us(prev_ts)) AS DOUBLE) / count(*) / 3600000000.0 AS avg_hours
FROM ordered WHERE prev_lsn IS NOT NULL
GROUP BY prev_status, status
"""

CAPTURE_LAG_SQL = """
WITH per_change AS (
  SELECT lsn, date_trunc('hour', commit_ts) AS hour, count(*) AS n,
         max(epoch_us(captured_at) - epoch_us(commit_ts)) AS max_lag,
         sum(epoch_us(captured_at) - epoch_us(commit_ts)) AS sum_lag,
         min(epoch_us(captured_at) - epoch_us(commit_ts)) AS first_lag
  FROM ops_order_changes GROUP BY lsn, date_trunc('hour', commit_ts)
)
SELECT hour, count(*) AS changes, sum(n) AS deliveries, sum(n) - count(*) AS redelivered,
       max(max_lag) / 1000000.0 AS max_lag_seconds, CAST(sum(sum_lag) AS DOUBLE) / sum(n) / 1000000.0 AS avg_lag_seconds,
       count(*) FILTER (WHERE first_lag > 3600000000) AS late_changes
FROM per_change GROUP BY hour
"""
