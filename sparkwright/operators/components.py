"""Connected components of an undirected edge table, by alternating star rewrites.

Each round points every node's larger neighbours at the node's smallest
neighbour, then every node's smaller neighbours at the smallest of them. Both
steps keep the components, never add edges beyond the input count plus the
nodes, and end in one star per component, in a number of rounds that grows
with the logarithm of the longest chain. A node with very many links is never
gathered in one task: its smallest neighbour comes from partial minimums, and
the join back is a plain equi-join that Spark can split when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.session import checkpointed


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    Links count in both directions. Rows with a null end are ignored; a node
    whose only link is to itself is its own component.
    """
    ends = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    ends = checkpointed(ends.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    stars, seen = ends.where("hi <> lo"), None
    while True:
        both = stars.unionByName(stars.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        smallest = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("root"))
        # Larger neighbours of a node move to the node's root.
        large = (stars.select(F.col("lo").alias("node"), "hi")
                 .join(smallest.withColumnRenamed("hi", "node"), "node")
                 .select("hi", F.col("root").alias("lo")).distinct())
        # A node's smaller neighbours, and the node itself, move to the smallest of them.
        root = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = (large.join(root, "hi")
                 .select(F.explode(F.array(F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")),
                                           F.struct("hi", F.col("root").alias("lo")))).alias("e"))
                 .select("e.hi", "e.lo").where("hi <> lo").distinct())
        stars = checkpointed(small)
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    nodes = ends.select(F.explode(F.array("hi", "lo")).alias("node")).distinct()
    return (nodes.join(stars.withColumnRenamed("hi", "node"), "node", "left")
            .select("node", F.coalesce("lo", "node").alias("component")))
