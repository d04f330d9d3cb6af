"""Landed loads whose numbers are distributed unlike those of all loads before them.

A load is all rows of one table with the same load time. Each load is read once
and leaves a short summary of its values, so later loads are compared with
summaries, never with earlier rows again.

A summary cuts the load's sorted values into at most ``SLOTS`` slots of equal
weight, and keeps where each slot ends. Shares read from it, also over many loads together,
are off by at most one slot, less than 0.004.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.plans.commerce import CONTRACTS
from mercata.sources.layered import LayeredTables

#: Prices, amounts and quantities to watch in each table.
WATCHED = {
    "products": ("unit_price", "cost"),
    "orders": ("subtotal_amount", "tax_amount", "shipping_amount", "total_amount"),
    "order_items": ("quantity", "unit_price", "discount_amount", "line_total"),
    "payments": ("payment_amount",),
}

SLOTS = 256

#: Blocks of loads are compared in so many tasks. Slots are few bytes until they are dealt to blocks, too few for Spark to choose more tasks than one.
TASKS = 256

SUMMARIES = "loads.summaries"
SUMMARY_KEY = ("table_name", "column_name", "_ingestion_timestamp")


def load_summaries(bronze: DataFrame, entity: str) -> DataFrame:
    """One row per load and watched column: ``value_count`` and ``slots`` (last value in hundredths, values below the slot, values up to its end).

    Text that can't be read as a number counts as no value.
    """
    fields = [CONTRACTS[entity].field(c) for c in WATCHED[entity]]
    values = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), (f.normalise(F.col(f.name)).cast("decimal(14,2)") * 100).cast("bigint").alias("value"))
        for f in fields
    ])
    of_load = ["column_name", "_ingestion_timestamp"]
    # Equal values are combined first, so the windows hold a load's distinct values only.
    counts = bronze.select("_ingestion_timestamp", F.inline(values)).groupBy(*of_load, "value").agg(F.count("value").alias("n"))
    load = Window.partitionBy(*of_load)
    up_to = F.sum("n").over(load.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.select(*of_load, "value", up_to.alias("up_to"), (up_to - F.col("n")).alias("below"), F.sum("n").over(load).alias("value_count"))
    slot = F.floor(F.try_divide(F.col("below") * SLOTS, F.col("value_count")))
    ends = placed.groupBy(*of_load, "value_count", slot.alias("slot")).agg(
        F.struct(F.max("value").alias("value"), F.min("below").alias("below"), F.max("up_to").alias("up_to")).alias("end")
    )
    ends = ends.groupBy(*of_load, "value_count").agg(F.array_sort(F.collect_list("end")).alias("slots"))
    known = F.filter("slots", lambda s: s["value"].isNotNull())
    return ends.select(F.lit(entity).alias("table_name"), *of_load, "value_count", known.alias("slots"))


def drift(summaries: DataFrame) -> DataFrame:
    """Each load's greatest distance to the distribution of all earlier loads of its table, and whether that is unusual.

    The limit is 0.1 plus what loads of that size differ by at random.
    Loads are numbered by time. Those before load *t* fall into one block for each
    bit that is set in *t*, so a load meets few blocks however many loads there are, and no task gets
    more than the summaries of one column.
    """
    column = Window.partitionBy("table_name", "column_name")
    in_time = column.orderBy("_ingestion_timestamp")
    earlier = F.coalesce(F.sum("value_count").over(in_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    heads = summaries.select(*SUMMARY_KEY, "value_count").select(
        "*", earlier.alias("earlier_count"), (F.row_number().over(in_time) - 1).alias("t"), (F.count(F.lit(1)).over(column) - 1).alias("last")
    )
    slots = summaries.select(*SUMMARY_KEY, F.inline("slots")).join(heads, [*SUMMARY_KEY])
    by_level = slots.withColumn("level", F.explode(F.sequence(F.lit(0), F.length(F.bin("last")) - 1)))
    # In each pair of neighbouring blocks, the later one looks up how many values of the earlier one are no greater than its own.
    by_level = by_level.withColumn("pair", F.expr("shiftright(t, level + 1)")).withColumn("later", F.expr("shiftright(t, level) % 2 = 1"))
    by_level = by_level.repartition(TASKS, "table_name", "column_name", "level", "pair")
    weight = F.when(F.col("later"), 0).otherwise(F.col("up_to") - F.col("below"))
    by_value = Window.partitionBy("table_name", "column_name", "level", "pair").orderBy("value")
    seen = by_level.select(
        *SUMMARY_KEY, "value", "below", "up_to", "value_count", "earlier_count", "later",
        F.sum(weight).over(by_value.rangeBetween(Window.unboundedPreceding, 0)).alias("earlier_up_to"),
        F.coalesce(F.sum(weight).over(by_value.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier_below"),
    ).filter("later")
    totals = seen.groupBy(*SUMMARY_KEY, "value", "below", "up_to", "value_count", "earlier_count").agg(
        F.sum("earlier_up_to").alias("earlier_up_to"), F.sum("earlier_below").alias("earlier_below")
    )
    gaps = [
        F.abs(F.try_divide(mine, "value_count") - F.try_divide(theirs, "earlier_count"))
        for mine, theirs in (("up_to", "earlier_up_to"), ("below", "earlier_below"))
    ]
    distances = totals.groupBy(*SUMMARY_KEY).agg(F.max(F.greatest(*gaps)).alias("distance"))
    by_chance = 2 * F.sqrt(F.try_divide(F.lit(1), "value_count") + F.try_divide(F.lit(1), "earlier_count"))
    return heads.join(distances, [*SUMMARY_KEY], "left").select(
        *SUMMARY_KEY, "value_count", "earlier_count", "distance", F.coalesce(F.col("distance") > 0.1 + by_chance, F.lit(False)).alias("drifted")
    )


class LoadHistory:
    """Stored summaries of all loads met so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = LayeredTables(spark, root)

    def take(self, bronze: Callable[[str], DataFrame]) -> None:
        """Summarise the loads that are not known yet; known ones are not read again."""
        known = self.tables.now(SUMMARIES) if SUMMARIES in self.tables.staged else None
        found = None
        for entity in WATCHED:
            rows = bronze(entity)
            if known is not None:
                rows = rows.join(known.filter(F.col("table_name") == entity).select("_ingestion_timestamp").distinct(), "_ingestion_timestamp", "left_anti")
            new = load_summaries(rows, entity)
            found = new if found is None else found.unionByName(new)
        if known is None:
            self.tables.create(SUMMARIES, found, SUMMARY_KEY)
        else:
            self.tables.change(SUMMARIES, known.limit(0), found)
        self.tables.commit()

    def report(self) -> DataFrame:
        return drift(self.tables.now(SUMMARIES))
