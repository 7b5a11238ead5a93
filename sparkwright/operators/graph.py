"""Link-graph operators on edge tables ``(src, dst)``.

Iterative algorithms keep the weighted edge table cached and partitioned by source
for the whole loop, so each round shuffles only the per-node ranks and the
pre-aggregated contributions (map-side sums per ``dst``, which keeps hub pages from
skewing a task). The links of a source that has very many are split into parts, each
with a copy of the source's rank. Lineage is cut by reliable checkpoints.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.text import whitespace_tokens
from sparkwright.operators.relational import broadcast_if_small
from sparkwright.session import checkpoint_root, shuffle_partitions

# Links of one source that may share a partition.
PART_LINKS = 1_000_000


def parse_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct ``(src, dst)`` from lines of white-space-separated fields.

    Fields are maximal runs of non-white-space; lines with fewer than two
    fields give no edge; further fields are ignored; self-links are kept.
    """
    fields = lines.select(whitespace_tokens(line_col).alias("f"))
    return (fields.where(F.size("f") >= 2)
            .select(F.get(F.col("f"), 0).alias("src"), F.get(F.col("f"), 1).alias("dst"))
            .distinct())


def adjacency(edges: DataFrame) -> DataFrame:
    """Per source: its sorted distinct targets and out-degree."""
    return (edges.groupBy("src").agg(F.sort_array(F.collect_set("dst")).alias("targets"))
            .withColumn("out_degree", F.size("targets").cast("long")))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def weighted_edges(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Edges with ``weight = 1 / out_degree(src)``; degrees are counted with partial sums per task."""
    degrees = out_degrees(edges) if degrees is None else degrees
    return edges.join(degrees, "src").select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("weight"))


class SplitEdges:
    """Weighted edges cached by source for many joins, with heavy sources split over partitions."""

    def __init__(self, edges: DataFrame, part_links: int = PART_LINKS):
        n = shuffle_partitions(edges.sparkSession)
        self._degrees = _persist(out_degrees(edges))
        parts = F.ceil(F.col("out_degree") / part_links).cast("int")
        # One row per heavy source, each standing for more than part_links edges.
        heavy = self._degrees.where(F.col("out_degree") > part_links).select(F.col("src").alias("heavy"), parts.alias("parts"))
        self.heavy = None if heavy.isEmpty() else broadcast_if_small(heavy)
        weighted = weighted_edges(edges, self._degrees)
        if self.heavy is None:
            self.edges = _persist(weighted.repartition(n, "src").sortWithinPartitions("src"))
        else:
            part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int")
            weighted = weighted.join(self.heavy, F.col("src") == F.col("heavy"), "left").withColumn("part", part)
            self.edges = _persist(weighted.select("src", "dst", "weight", "part").repartition(n, "src", "part"))

    def join(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """``values (node, ...)`` beside the edges that leave each node.

        A left join keeps nodes without edges, once and with null edge columns.
        """
        if self.heavy is None:
            return values.join(self.edges, F.col("node") == F.col("src"), how)
        parts = F.coalesce(F.col("parts"), F.lit(1))
        copies = (values.join(self.heavy, F.col("node") == F.col("heavy"), "left")
                  .withColumn("copy", F.explode(F.sequence(F.lit(0), parts - 1))))
        joined = copies.join(self.edges, (F.col("node") == F.col("src")) & (F.col("copy") == F.col("part")), how)
        # A part of a heavy source can be empty; that isn't a node without edges.
        joined = joined.where(F.col("src").isNotNull() | F.col("heavy").isNull())
        return joined.select(*values.columns, "src", "dst", "weight")

    def release(self) -> None:
        self.edges.unpersist()
        self._degrees.unpersist()


def contributions(weighted: DataFrame, ranks: DataFrame, node_col: str = "node",
                  value_col: str = "rank") -> DataFrame:
    """What each node receives when every ranked source sends rank x weight along its edges."""
    sent = weighted.join(ranks.withColumnRenamed(node_col, "src"), "src")
    return _received(sent, node_col, value_col)


def _received(sent: DataFrame, node_col: str = "node", value_col: str = "rank") -> DataFrame:
    return (sent.groupBy(F.col("dst").alias(node_col))
            .agg(F.sum(F.col(value_col) * F.col("weight")).alias("received")))


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _damped(received: DataFrame, damping: float) -> DataFrame:
    return received.select("node", (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank"))


def pagerank(edges: DataFrame, rounds: int = 10, damping: float = 0.85,
             checkpoint_every: int = 3, part_links: int = PART_LINKS) -> DataFrame:
    """Naive damped PageRank: ``(node, rank)`` after ``rounds`` rounds.

    Sources start at rank 1.0; each round a node's new rank is
    ``(1 - damping) + damping * received``. Nodes that receive nothing drop
    out and dangling nodes send nothing, so mass is not conserved and ranks
    are not normalised.
    """
    checkpoint_root(edges.sparkSession)
    links = SplitEdges(edges, part_links)
    ranks = links.edges.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(1, rounds + 1):
        ranks = _damped(_received(links.join(ranks)), damping)
        if i % checkpoint_every == 0 or i == rounds:
            ranks = ranks.checkpoint(eager=True)
    links.release()
    return ranks


def pagerank_until_stable(edges: DataFrame, tol: float = 1e-6, max_rounds: int = 50, damping: float = 0.85,
                          part_links: int = PART_LINKS) -> DataFrame:
    """Naive damped PageRank repeated until no rank moves by more than ``tol``: ``(node, rank, rounds)``.

    The update is the one of ``pagerank``; a node absent in one round counts
    as rank 0 there. Only the largest change reaches the driver each round.
    """
    checkpoint_root(edges.sparkSession)
    links = SplitEdges(edges, part_links)
    ranks = links.edges.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))
    ranks = ranks.checkpoint(eager=True)
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        new = _damped(_received(links.join(ranks)), damping)
        both = new.join(ranks.withColumnRenamed("rank", "old"), "node", "full")
        both = both.select("node", "rank",
                           F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))).alias("change"))
        both = both.checkpoint(eager=True)
        change = both.agg(F.max("change")).first()[0] or 0.0
        ranks = both.where(F.col("rank").isNotNull()).select("node", "rank")
        if change <= tol:
            break
    links.release()
    return ranks.select("node", "rank", F.lit(rounds).alias("rounds"))


def mass_flow(edges: DataFrame, initial: float = 1.0, tol: float = 1e-9, max_rounds: int = 100,
              part_links: int = PART_LINKS) -> DataFrame:
    """Undamped mass flow to a fixed point: ``(node, mass, rounds)``.

    Every node in any edge starts with ``initial``. Each round a node with
    out-links splits all its mass equally over them; a node without out-links
    keeps its mass. Stops after the first round whose largest absolute change
    is at most ``tol``, or after ``max_rounds``.

    Pages are numbered once, so that a round moves and compares numbers and not urls. The links stay
    cached, partitioned and sorted by source, and a node without out-links has one to itself. Every link
    brings its share to the target, and every node its old mass to itself, so one aggregation yields the
    new mass and the change. Only the largest change reaches the driver.
    The state is checkpointed every round: re-analysing a plan that is many
    rounds deep costs more than writing the small state.
    """
    checkpoint_root(edges.sparkSession)
    # The links are read four times below.
    edges = edges.where("src is not null and dst is not null").checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("name")).unionByName(edges.select(F.col("dst").alias("name"))).distinct()
    # Numbers are only fixed once they are written.
    nodes = nodes.withColumn("node", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = (edges.join(nodes.toDF("src", "from"), "src").join(nodes.toDF("dst", "to"), "dst")
                .select(F.col("from").alias("src"), F.col("to").alias("dst")).checkpoint(eager=True))
    ends = nodes.select("node").join(numbered.select(F.col("src").alias("node")).distinct(), "node", "left_anti")
    links = SplitEdges(numbered.unionByName(ends.select(F.col("node").alias("src"), F.col("node").alias("dst"))), part_links)
    state = nodes.select("node", F.lit(float(initial)).alias("mass"))
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        sent = links.join(state).select(F.col("dst").alias("node"), (F.col("mass") * F.col("weight")).alias("add"), F.lit(0.0).alias("old"))
        kept = state.select("node", F.lit(0.0).alias("add"), F.col("mass").alias("old"))
        new_state = sent.unionByName(kept).groupBy("node").agg(F.sum("add").alias("mass"), F.sum("old").alias("old"))
        new_state = new_state.select("node", "mass", F.abs(F.col("mass") - F.col("old")).alias("change"))
        new_state = new_state.checkpoint(eager=True)
        change = new_state.agg(F.max("change")).first()[0] or 0.0
        state = new_state.drop("change")
        if change <= tol:
            break
    links.release()
    return nodes.join(state, "node").select(F.col("name").alias("node"), "mass", F.lit(rounds).alias("rounds"))
