"""Generic conform operators: any contract, any DataFrame.

The steps, in the order that defines silver (validation before deduplication,
parents after it):

1. ``standardise``  - one ``select`` of normalised, typed columns;
2. ``validate``     - one ``filter`` on the conjunction of the row tests;
3. ``latest_per_key`` - one row per key, newest version first;
4. ``require_parent`` - left-semi joins against parent tables.

Deduplication is an arg-max aggregate (``max`` of a struct whose leading
fields are the ordering), not a window: Spark combines it map-side, so a key
repeated in a third of all rows still shuffles only one partial winner per
map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.columns import truth
from mercata.plans.contracts import LINEAGE_COLUMNS, EntityContract

RAW_ID = "_raw_id"


def standardise(df: DataFrame, contract: EntityContract, keep_raw_id: bool = False) -> DataFrame:
    """Normalise and type every contract column; lineage columns pass through."""
    cols: list[Column] = [
        f.normalise(F.col(f.name)).cast(f.dtype).alias(f.name) for f in contract.fields
    ]
    cols += [F.col(c) for c in LINEAGE_COLUMNS]
    if keep_raw_id:
        cols.append(F.col(contract.key).alias(RAW_ID))
    return df.select(*cols)


def row_valid(contract: EntityContract) -> Column:
    """TRUE when every row test passes; NULL counts as failure."""
    tests = [truth(f.test()) for f in contract.fields if f.test is not None]
    out = F.lit(True)
    for t in tests:
        out = out & t
    return out


def validate(df: DataFrame, contract: EntityContract) -> DataFrame:
    return df.filter(row_valid(contract))


def first_failed_column(contract: EntityContract) -> Column:
    """Name of the first column, in table order, whose row test fails; NULL when all pass."""
    return F.coalesce(
        *[
            F.when(~truth(f.test()), F.lit(f.name))
            for f in contract.fields
            if f.test is not None
        ],
        F.lit(None).cast("string"),
    )


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows; what their columns are computed from isn't computed again by each filter on them.

    Spark moves a filter below the columns that it tests, which parses every tested text once for
    the filter, again for each test that shares it, and again for the result. It doesn't move filters below ``inline``.
    All columns are computed, so this is for jobs that need whole rows.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str] = LINEAGE_COLUMNS,
    versions: str | None = None,
) -> DataFrame:
    """One row per key: greatest ``order`` columns first, then greatest remaining values.

    NULL ranks lowest in every field. The choice does not depend on
    partitioning or read order. ``versions`` names a column to add for the number of rows that the key had.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = list(order) + rest
    winner = F.max(F.struct(*[F.col(c) for c in ranked])).alias("_w")
    counted = {versions: F.count(F.lit(1)).alias(versions)} if versions else {}
    chosen = df.groupBy(*keys).agg(winner, *counted.values())
    return chosen.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in ranked], *counted).select(*df.columns, *counted)


def newest_then_lowest(df: DataFrame, group: str, time_col: str, id_col: str) -> DataFrame:
    """One row per ``group``: latest ``time_col``, then lowest ``id_col``.

    ``id_col`` must be unique, so the choice is total. Implemented as a min of
    a struct led by the negated time, which Spark combines map-side.
    """
    others = [c for c in df.columns if c not in (group, id_col)]
    key = F.struct(
        (-F.unix_micros(F.col(time_col))).alias("_t"),
        F.col(id_col).alias(id_col),
        *[F.col(c) for c in others],
    )
    return (
        df.groupBy(group)
        .agg(F.min(key).alias("_w"))
        .select(group, *[F.col(f"_w.{c}").alias(c) for c in [id_col, *others]])
        .select(*df.columns)
    )


def require_parent(
    child: DataFrame,
    parent: DataFrame,
    on: str,
    condition=None,
) -> DataFrame:
    """Keep child rows whose ``on`` key exists in ``parent`` (and, optionally, a residual test).

    ``condition(child_alias, parent_alias)`` returns an extra join predicate,
    such as an event-time ordering. Parents are key-unique, so a left-semi join
    keeps each child row at most once. The parent side is not forced to
    broadcast; adaptive execution broadcasts it only when its measured size is
    small, and splits skewed keys otherwise.
    """
    c, p = child.alias("_c"), parent.alias("_p")
    pred = F.col(f"_c.{on}") == F.col(f"_p.{on}")
    if condition is not None:
        pred = pred & condition(lambda n: F.col(f"_c.{n}"), lambda n: F.col(f"_p.{n}"))
    return c.join(p, pred, "left_semi").select(*[F.col(f"_c.{x}").alias(x) for x in child.columns])


def missing_parent(child: DataFrame, parent: DataFrame, on: str, condition=None) -> DataFrame:
    """The complement of ``require_parent``: child rows without a qualifying parent."""
    c, p = child.alias("_c"), parent.alias("_p")
    pred = F.col(f"_c.{on}") == F.col(f"_p.{on}")
    if condition is not None:
        pred = pred & condition(lambda n: F.col(f"_c.{n}"), lambda n: F.col(f"_p.{n}"))
    return c.join(p, pred, "left_anti").select(*[F.col(f"_c.{x}").alias(x) for x in child.columns])


def reconciled_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order ids whose line totals sum exactly to the order's subtotal.

    Lines are summed per order with a partial (map-side) aggregate, so a hot
    order cannot pile up in one task.
    """
    sums = lines.groupBy("order_id").agg(F.sum("line_total").alias("_line_sum"))
    heads = orders.select("order_id", "subtotal_amount")
    return sums.join(heads, "order_id").filter(F.col("_line_sum") == F.col("subtotal_amount")).select(
        "order_id"
    )


def reconcile_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep an order's lines only if all of them together sum to its subtotal."""
    return lines.join(reconciled_orders(lines, orders), "order_id", "left_semi").select(*lines.columns)
