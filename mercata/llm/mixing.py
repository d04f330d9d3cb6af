"""Mixing sources to target weights without sorting documents.

Every document has a fixed place on a hash scale. A source that needs more
words than it has is taken whole as often as fits; for the rest, documents below
a threshold on the scale are taken once more. The threshold is read from nested
histograms: words are summed by source and hash bucket, the bucket where a
source's budget runs out is found, and only that bucket is divided further.
The final pass is a filter on the hash, so a rerun takes the same documents.

Where a budget ends inside a document that is larger than what is left, the document is passed
over and the search goes on behind it among documents that still fit, until
the rest is a small share of the target. If taking one of these documents after all
comes nearer to the target, the search ends with it.

Defined cases: a null text has size 0 and a null source is a source of its own,
ordered last; repeated rows share their place and are taken together; an empty
table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.session import materialize

WORD = r"[^\x20\x09-\x0D]+"

#: The hash scale has 2**SCALE places; each histogram divides a bucket into 2**STEP.
SCALE, STEP = 40, 10

#: One row per source is broadcast up to this many sources.
BROADCAST_SOURCES = 50_000


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """(key, source_size, target) of each source.

    Sources weigh ``weights`` in turn, by code point of their name, and share
    the total size; what exceeds ``most`` times a source's size is shared by the others.
    """
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    # Rows are numbered by sorted partition, so no task holds all sources.
    ordered = materialize(
        sources.orderBy((F.col("key") == "").asc(), "key").withColumn("_at", F.monotonically_increasing_id()), "sources"
    ).withColumns({"_part": F.shiftright("_at", 33), "_row": F.col("_at").bitwiseAND((1 << 33) - 1)})
    parts = ordered.groupBy("_part").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = ordered.join(parts.select("_part", before.alias("_before")), "_part")
    turn = F.pmod(F.col("_before") + F.col("_row"), F.lit(len(weights))).cast("int") + 1
    weighted = materialize(
        numbered.select("key", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight")), "source-weights"
    )
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    limit, share = most * F.col("source_size"), 0.0
    while True:
        full = F.col("weight") * share > limit
        row = weighted.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total - (row[0] or 0)) / row[1] if row[1] else share
        if new <= share:
            break
        share = new
    return weighted.select("key", "source_size", F.least(F.col("weight") * share, limit).cast("double").alias("target"))


def _thresholds(sizes: DataFrame, open_: DataFrame) -> DataFrame:
    """``open_`` with the place where each source's ``rest`` runs out, counting documents of at most ``most`` words from place ``start`` on.

    Columns are ``stop``, the ``words`` up to it and those at it (``edge``).
    """
    step = open_.withColumns({"_from": F.lit(0).cast("bigint"), "_words": F.lit(0).cast("bigint"), "_edge": F.lit(0).cast("bigint")})
    own = ["key", "start", "most", "rest"]
    for bits in range(SCALE - STEP, -1, -STEP):
        inside = sizes.join(step.select(*own, "_from"), "key").filter(
            (F.col("place") >= F.greatest("_from", "start")) & (F.col("place") < F.col("_from") + (1 << (bits + STEP))) & (F.col("size") <= F.col("most"))
        )
        sums = inside.groupBy("key", F.shiftright("place", bits).alias("_bucket")).agg(F.sum("size").alias("_sum"))
        upto = F.sum("_sum").over(Window.partitionBy("key").orderBy("_bucket"))
        found = sums.withColumn("_upto", upto).join(step.select("key", F.col("rest").alias("_rest"), F.col("_words").alias("_before")), "key")
        over = F.col("_before") + F.col("_upto") > F.col("_rest")
        crossing = found.groupBy("key").agg(F.min(F.when(over, F.struct("_bucket", "_upto", "_sum"))).alias("_cross"), F.max("_upto").alias("_all"))
        # Without a bucket that exceeds the rest, everything in the range is taken.
        step = materialize(
            step.join(crossing, "key", "left").select(
                *own,
                (F.col("_words") + F.coalesce(F.col("_cross._upto") - F.col("_cross._sum"), "_all", F.lit(0))).alias("_words"),
                F.coalesce(F.shiftleft("_cross._bucket", bits), F.col("_from") + (1 << (bits + STEP))).alias("_from"),
                F.coalesce("_cross._sum", F.lit(0)).alias("_edge"),
            ),
            "mix-thresholds",
        )
    return step.select(*own, F.col("_from").alias("stop"), F.col("_words").alias("words"), F.col("_edge").alias("edge"))


def take_plan(sizes: DataFrame, targets: DataFrame, near: float = 0.02) -> DataFrame:
    """``targets`` with the ``whole`` copies that every document gets, and the ``ranges`` of places in which it gets one more.

    A range counts for documents of at most ``most`` words. Further ranges are
    sought only for sources whose rest is above ``near`` times the target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("whole", whole)
    open_ = plan.select(
        "key",
        F.lit(0).cast("bigint").alias("start"),
        F.lit(2**62).cast("bigint").alias("most"),
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"),
    )
    found, enough = [], near * F.col("target")
    while True:
        edges = materialize(_thresholds(sizes, open_).join(targets.select("key", "target"), "key"), "mix-ranges")
        left = F.col("rest") - F.col("words")
        over = F.when(F.col("edge") > 0, F.col("edge") - left)  # what the place where the budget ends is too much
        found.append(edges.select("key", F.struct(F.lit(len(found)).alias("turn"), "start", "stop", "most", over.alias("over"), left.alias("left")).alias("range")))
        open_ = edges.filter((over > enough) & (left > enough)).select(
            "key", (F.col("stop") + 1).alias("start"), F.floor(left).alias("most"), left.alias("rest")
        )
        if open_.isEmpty():
            break
    ranges = found[0]
    for more in found[1:]:
        ranges = ranges.union(more)
    last = F.struct(F.coalesce("range.over", F.lit(float("inf"))).alias("over"), "range.turn")
    ends = ranges.groupBy("key").agg(F.collect_list("range").alias("ranges"), F.min(last).alias("last"), F.max_by("range.left", "range.turn").alias("left"))
    end = F.when(F.col("last.over") < F.col("left"), F.col("last.turn"))
    cut = F.filter("ranges", lambda r: F.col("end").isNull() | (r["turn"] <= F.col("end")))
    taken = F.transform(cut, lambda r: F.struct(r["start"].alias("start"), (r["stop"] + F.when(r["turn"] == F.col("end"), 1).otherwise(0)).alias("stop"), r["most"].alias("most")))
    return plan.join(ends.withColumn("end", end).select("key", taken.alias("ranges")), "key")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    most: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """All documents with their ``size`` in words, ``source_size``, the source's ``target`` and the ``copies`` to take.

    Input columns with these names are replaced. No document is taken more than ``most`` times.
    """
    own = {"size", "source_size", "target", "copies"}
    text = F.col(f"`{text_col}`").cast("string")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in own]
    placed = docs.select(
        F.struct(*kept).alias("row"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        _source_key(F.col(f"`{source_col}`")).alias("key"),
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(f"`{id_col}`"), text), 64 - SCALE).alias("place"),
    )
    sizes = materialize(placed.select("key", "size", "place"), "sizes")
    plan = take_plan(sizes, source_targets(sizes, weights, most))
    if plan.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    once_more = F.exists(
        "ranges", lambda r: (F.col("place") >= r["start"]) & (F.col("place") < r["stop"]) & (F.col("size") <= r["most"])
    )
    copies = F.col("whole") + once_more.cast("bigint")
    return placed.join(plan, "key").select("row.*", "size", "source_size", "target", F.least(copies, F.lit(most)).alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
