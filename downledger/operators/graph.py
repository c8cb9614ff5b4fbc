"""Connected components by alternating stars.

Links are rewritten until every component is a star around its smallest node.
In a *large* step each node hands the smallest node it knows to all its larger
neighbours; in a *small* step it hands it to its smaller ones.  Both steps keep
the components, never add links in number, and shorten long chains by about
half, so the rounds grow with the logarithm of the longest chain and end by
themselves.  The minimum per node is a grouped aggregation with map-side partial
results, and joins on a node with very many links are split by Spark's skew
join.  Each round is checkpointed in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downledger.session import cut_lineage


def linked_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links``, whose first two columns hold the linked nodes.

    ``component`` is the smallest node of the component.  Links with a null end
    are ignored; a node linked only to itself is a component of its own.
    """
    a, b = (F.col(name) for name in links.columns[:2])
    pairs = cut_lineage(links.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    alone = pairs.where("node = root").select("node", F.col("node").alias("component"))
    stars, before = pairs.where("node != root"), None
    while before != (before := _signature(stars)) and before[0]:
        stars = cut_lineage(_small_step(_large_step(stars)))
    roots = stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return stars.withColumnRenamed("root", "component").union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_step(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("root", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    return both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _small_step(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    lower = stars.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return lower.union(least).distinct()


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``node, component`` for every node of ``memberships``; nodes that share a key are linked.

    Each key links its nodes to its smallest one, so no pairs are listed.
    """
    rows = memberships.select(F.col(node).alias("node"), F.col(key).alias("key"))
    smallest = rows.groupBy("key").agg(F.min("node").alias("least"))
    return linked_components(rows.join(smallest, "key").select("node", "least"))
