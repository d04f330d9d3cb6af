"""Market-basket operators: co-occurring product pairs, frequent itemsets and frequent sequences.

A basket is the set of distinct products of one order. Pair counting prunes
products below the support threshold before pairing (a pair can never be
more frequent than either of its products), stores the pruned baskets once
(as Parquet in the shared folder, so both sides of the pairing read them
rather than recompute them), then pairs products within each basket by a self-join on the order id and counts pairs with a partial
aggregate, so a product on a tenth of all baskets is combined map-side.
Frequent itemsets of any size use Spark's parallel FP-Growth, and frequent
sequences its PrefixSpan.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.session import materialize


def basket_items(lines: DataFrame, basket: str = "order_id", item: str = "product_id") -> DataFrame:
    """Distinct (basket, item) pairs."""
    return lines.select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct()


def pair_statistics(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Pairs (a < b) found together in at least ``min_baskets`` baskets, with support, confidence and lift."""
    items = materialize(items, "baskets")
    n_baskets = items.agg(F.count_distinct("basket")).scalar()
    item_counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("_baskets"))
    frequent = item_counts.filter(F.col("_baskets") >= min_baskets)
    kept = materialize(items.join(frequent.select("item"), "item", "left_semi"), "frequent-baskets")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = (
        a.join(b, (F.col("a.basket") == F.col("b.basket")) & (F.col("a.item") < F.col("b.item")))
        .groupBy(F.col("a.item").alias("product_a"), F.col("b.item").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .filter(F.col("order_count") >= min_baskets)
    )
    ca = frequent.select(F.col("item").alias("product_a"), F.col("_baskets").alias("_na"))
    cb = frequent.select(F.col("item").alias("product_b"), F.col("_baskets").alias("_nb"))
    n = n_baskets.cast("double")
    return (
        pairs.join(ca, "product_a")
        .join(cb, "product_b")
        .select(
            "product_a",
            "product_b",
            "order_count",
            (F.col("order_count") / n).alias("support"),
            (F.col("order_count") / F.col("_na")).alias("confidence_a_b"),
            (F.col("order_count") / F.col("_nb")).alias("confidence_b_a"),
            (F.col("order_count") * n / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift"),
        )
    )


def frequent_itemsets(items: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every itemset held by at least ceiling(min_support × baskets) baskets, with its basket count.

    Baskets are built per order (the distinct products of one order) and
    mined with FP-Growth, whose support threshold is the same ceiling.
    """
    baskets = materialize(items.groupBy("basket").agg(F.collect_set("item").alias("items")), "baskets")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("order_count"),
    )


def frequent_sequences(paths: DataFrame, min_support: str, longest: int) -> DataFrame:
    """(sequence, length, count, support) of every pattern that at least ``min_support`` of the paths contain.

    ``paths`` has a ``sequence`` of steps, each a set of items. A path contains
    a pattern if the pattern's steps are subsets of different steps of the path, in the same order.
    ``min_support`` is a decimal fraction as text, held exactly. ``longest``
    bounds the number of items a pattern can have.
    """
    total = paths.count()
    least = max(math.ceil(Fraction(min_support) * total), 1)
    # The miner rounds support times rows up; half a row less gives just this count, free of rounding errors.
    miner = PrefixSpan(minSupport=(least - 0.5) / max(total, 1), maxPatternLength=longest, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(paths)
    steps = F.transform("sequence", lambda step: F.array_sort(step))
    return found.select(
        steps.alias("sequence"),
        F.aggregate("sequence", F.lit(0), lambda n, step: n + F.size(step)).alias("length"),
        F.col("freq").alias("count"),
        (F.col("freq") / F.lit(total)).alias("support"),
    )
