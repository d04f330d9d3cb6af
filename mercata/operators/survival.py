"""Kaplan-Meier estimates: how many cases still wait after a given time, counting those not finished yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(cases: DataFrame, group: str, duration: str, finished: str) -> DataFrame:
    """(group, duration, at_risk, events, share) for each duration at which a case of the group finished.

    ``at_risk`` counts cases that lasted at least that long, finished or not, and
    ``share`` estimates how many last longer. Cases are counted per duration
    first, so a window holds one row per distinct duration of a group.
    """
    counts = cases.groupBy(group, duration).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(finished)).alias("events"))
    longest_first = Window.partitionBy(group).orderBy(F.desc(duration)).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("_n").over(longest_first)).filter("events > 0")
    shortest_first = Window.partitionBy(group).orderBy(duration).rowsBetween(Window.unboundedPreceding, 0)
    stays = 1 - F.col("events") / F.col("at_risk")
    # The logarithm of zero is null: once nobody is left waiting, the share stays zero.
    share = F.when(F.min(stays).over(shortest_first) == 0, 0.0).otherwise(F.exp(F.sum(F.ln(stays)).over(shortest_first)))
    return at_risk.select(group, duration, "at_risk", "events", share.alias("share"))
