"""Ranking and sequencing operators that never put one key's rows in one task.

* ``value_ranks``: the 1-based position of the first row holding each value in
  a global sort, computed over *distinct values* with range buckets, so no
  unpartitioned window sees the table.
* ``sequence_within``: row number and predecessor of each row inside a group
  ordered by time, split into (group, time bucket) segments so a hot group is
  spread over many tasks; only the per-segment summaries are scanned per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(
    df: DataFrame,
    value: str,
    ascending: bool = True,
    buckets: int = 64,
) -> DataFrame:
    """Per distinct non-null ``value``: ``_rank`` (1 + rows strictly before it) and ``_n`` (rows).

    Rows are first combined per value (a map-side aggregate, so a value held
    by a third of the rows costs one row). Distinct values are split into
    range buckets whose bounds come from approximate quantiles, which brings
    at most ``buckets`` numbers to the driver; running counts are computed
    inside each bucket and offset by the counts of the buckets before it.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    key = F.col(value).cast("double") * (1.0 if ascending else -1.0)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(counts.select(key.alias("_k")).approxQuantile("_k", probs, 0.001)))
    bounds_arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    with_bucket = counts.withColumn("_k", key).withColumn(
        "_bucket", F.size(F.filter(bounds_arr, lambda b: b < F.col("_k")))
    )
    order = F.col(value).asc() if ascending else F.col(value).desc()
    local = with_bucket.withColumn(
        "_before",
        F.coalesce(
            F.sum("_cnt").over(
                Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    totals = with_bucket.groupBy("_bucket").agg(F.sum("_cnt").alias("_bucket_rows"))
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_rows").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_bucket_rows").over(Window.partitionBy(F.lit(1))).alias("_n"),
    )
    # ``offsets`` has one row per bucket (at most ``buckets``), so broadcasting it is bounded.
    return local.join(F.broadcast(offsets), "_bucket").select(
        value,
        (F.lit(1) + F.col("_offset") + F.col("_before")).cast("bigint").alias("_rank"),
        F.col("_n").cast("bigint").alias("_n"),
    )


def quintile_score(rank: Column, n: Column) -> Column:
    """Score 1..5 from a 1-based rank among n: 1 + floor(5 × (rank − 1) / n)."""
    return (F.lit(1) + F.floor(F.lit(5) * (rank - 1) / n)).cast("int")


def sequence_within(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add ``_position`` (1-based) and ``_prev_<c>`` for each ``c`` in ``carry``, per ``group``.

    Rows are ordered by ``order`` within ``group``; ``bucket`` must be
    monotone in that order (a time bucket of the first order column). Each
    (group, bucket) segment is numbered on its own; per segment, a row count
    and the last row are summarised, and a window over the summaries of one
    group (one row per non-empty bucket) supplies each segment's offset and
    the predecessor of its first row.
    """
    order_cols = list(order)
    tail = [c for c in carry if c not in order_cols]
    seg = df.withColumn("_seg", bucket)
    w_seg = Window.partitionBy(group, "_seg").orderBy(*order_cols)
    row = F.struct(*[F.col(c) for c in order_cols + tail])
    local = seg.withColumn("_local", F.row_number().over(w_seg)).withColumn(
        "_lag", F.lag(row).over(w_seg)
    )
    summary = seg.groupBy(group, "_seg").agg(
        F.count(F.lit(1)).alias("_seg_rows"), F.max(row).alias("_seg_last")
    )
    w_grp = Window.partitionBy(group).orderBy("_seg")
    summary = summary.select(
        group,
        "_seg",
        F.coalesce(
            F.sum("_seg_rows").over(w_grp.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_seg_last").over(w_grp).alias("_prev_seg_last"),
    )
    joined = local.join(summary, [group, "_seg"])
    prev = F.when(F.col("_local") == 1, F.col("_prev_seg_last")).otherwise(F.col("_lag"))
    out = joined.withColumn("_position", (F.col("_offset") + F.col("_local")).cast("int")).withColumn(
        "_prev", prev
    )
    for c in carry:
        out = out.withColumn(f"_prev_{c}", F.col(f"_prev.{c}"))
    return out.drop("_seg", "_local", "_lag", "_offset", "_prev_seg_last", "_prev")
