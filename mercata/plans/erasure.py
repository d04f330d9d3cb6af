"""Removing the personal data of given customers from all stored layers.

Orders and revenue stay; only what tells who the customer is goes. Rows are
changed in place of the old ones, so counts and sums hold, and a table without
a concerned row is not written at all. Older versions of a table keep the data
until their folders are deleted, as a data retention job should do once
no reader uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.columns import lower, upper
from mercata.sources.store import LakeStore

#: The stored tables that hold personal data, and the columns that become null.
PERSONAL = {
    ("bronze", "customers"): ("first_name", "last_name", "city"),
    ("silver", "customers"): ("first_name", "last_name", "city"),
    ("gold", "customer_revenue"): ("first_name", "last_name"),
}


def erased(rows: DataFrame, ids: DataFrame, emptied: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """The rows with the data of the listed customers removed, and those rows that this changes."""
    stand_in = F.concat(F.lit("erased-"), lower(F.col("customer_id")))
    listed = ids.select(upper(F.col("customer_id")).alias("_erase")).filter("_erase is not null").distinct()
    marked = rows.join(listed, upper(F.col("customer_id")) == F.col("_erase"), "left")
    concerned = F.col("_erase").isNotNull()
    new = {c: F.lit(None).cast(rows.schema[c].dataType) for c in emptied} | {"email": stand_in}
    open_ = F.lit(False)
    for c, value in new.items():
        open_ = open_ | ~F.col(c).eqNullSafe(value)
    cleaned = marked.select(*[F.when(concerned, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in rows.columns])
    return cleaned, marked.filter(concerned & open_)


def erase_customers(store: LakeStore, ids: DataFrame) -> DataFrame:
    """Erase the customers whose ``customer_id`` is listed, and return bronze customers as stored afterwards.

    Ids are compared without surrounding spaces and letter case, so all versions
    and repeats of a customer are found. Running it again changes nothing.
    """
    for (layer, name), emptied in PERSONAL.items():
        cleaned, left = erased(store.read(layer, name), ids, emptied)
        if not left.isEmpty():
            store.write(cleaned, layer, name)
    return store.read("bronze", "customers")
