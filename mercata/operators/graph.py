"""Connected components of a record-linkage graph, as iterated DataFrame joins.

Records sharing a value are linked to the group's smallest id (a star), not
to each other, so a value shared by a third of all records yields one edge
per record rather than all pairs. Components are then found by rewiring edges
towards each component's smallest node, which takes a logarithmic number of
rounds. Each round's edges are written as Parquet below the cluster's
checkpoint folder so lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.session import materialize


def star_edges(df: DataFrame, node: str, group: Sequence[Column]) -> DataFrame:
    """Edges (src, dst) from every member of a group to the group's smallest node id."""
    keyed = df.select(F.col(node).alias("src"), *[g.alias(f"_g{i}") for i, g in enumerate(group)])
    gcols = [f"_g{i}" for i in range(len(group))]
    hubs = keyed.groupBy(*gcols).agg(F.min("src").alias("dst"))
    return keyed.join(hubs, gcols).filter(F.col("src") != F.col("dst")).select("src", "dst")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id in the node's component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``.
    Edges are rewired until every node hangs on its component's smallest node:
    one half-round links each node's larger neighbours to the smallest node it
    sees, the other its smaller ones. Paths shrink by a constant factor per
    round, so even a long chain takes a logarithmic number of rounds.
    """
    links = _ordered(edges.select("src", "dst"))
    state = None
    while True:
        links = materialize(links, "component-links")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = _link_smaller(_link_larger(links))
    found = links.groupBy("src").agg(F.min("dst").alias("component"))
    return nodes.join(found, nodes["node"] == found["src"], "left").select("node", F.coalesce("component", "node").alias("component"))


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    pair = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    return pair.filter("src != dst").distinct()


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node that the node sees."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("_least"))
    return _ordered(both.filter("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("_least").alias("dst")))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("_least"))
    moved = edges.join(least, "src").select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    return _ordered(moved.unionByName(least.withColumnRenamed("_least", "dst")))
