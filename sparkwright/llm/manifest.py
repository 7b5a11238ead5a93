"""Proofs that single documents belong to a dataset, from a tree of digests.

A table's rows are leaves in trees, one tree per group. Runs of up to three neighbouring
digests are hashed together, level by level, until one digest is left; the groups' last
digests form a tree of their own, and its last digest stands for the whole dataset.

The tree is stored as records that are looked up by digest: the record of a node holds the
children below it, six levels at a time, which are 729 nodes at most. To prove leaves, requests
start at the root and follow the base-3 digits of their place downwards, collecting the
neighbours they pass. Requests below the same node travel as one, so that the upper levels
are read once for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.ordering import global_rank
from sparkwright.session import checkpointed

FAN = 3
LEVELS = 6  # levels of children in a record
SPAN = FAN ** LEVELS
_POWERS = [FAN ** k for k in range(LEVELS + 1)]
PROOF = "array<struct<left:string,right:string>>"


def digest(*values: Column | str) -> Column:
    """Hexadecimal SHA-256 of values joined unambiguously: ``-`` for a null, else byte length, ``:`` and value."""
    def part(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def fold(node: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its neighbours on the way up."""
    return F.aggregate(proof, node, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]), 256))


@dataclass(frozen=True)
class Manifest:
    """A stored tree: where its records lie, how many records deep both parts are, and its root (None without rows)."""

    path: str
    group_depth: int
    leaf_depth: int
    root: str | None


def _levels_above(nodes: Column, height: Column) -> Column:
    """``nodes`` and the ``height`` levels above them, lowest first."""
    def above(below: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FAN).cast("int"))
        return F.transform(runs, lambda k: F.sha2(F.array_join(F.slice(below, k * FAN + 1, FAN), ""), 256))

    return F.aggregate(F.sequence(F.lit(1), height), F.array(nodes),
                       lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))


def _grow(nodes: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Store the records above ``nodes(tree, place, node)``; return ``(tree, node)`` of the tops, and the depth in records."""
    spark = nodes.sparkSession
    sizes = checkpointed(nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("nodes")))
    most, depth = sizes.agg(F.max("nodes")).first()[0] or 0, 0
    while most > 1:
        block = F.floor(F.col("place") / SPAN).cast("long")
        groups = (nodes.groupBy("tree", block.alias("place"))
                  .agg(F.sort_array(F.collect_list(F.struct("place", "node"))).alias("below")).join(sizes, "tree"))
        height = F.size(F.filter(F.array(*map(F.lit, _POWERS[:-1])), lambda p: p < F.col("nodes")))
        levels = F.when(F.col("nodes") > 1, _levels_above(F.col("below.node"), height)).otherwise(F.array("below.node"))
        groups = groups.select("tree", "place", levels.alias("levels"))
        groups = groups.select("tree", "place", F.element_at(F.element_at("levels", -1), 1).alias("node"), "levels")
        groups.write.parquet(f"{path}/{depth}")
        nodes = spark.read.parquet(f"{path}/{depth}").select("tree", "place", "node")
        sizes = sizes.withColumn("nodes", F.ceil(F.col("nodes") / SPAN))
        most, depth = -(-most // SPAN), depth + 1
    return nodes.select("tree", "node"), depth


def _descend(tops: DataFrame, requests: DataFrame, path: str, depth: int) -> DataFrame:
    """Take ``requests(tree, place, item)`` from ``tops(tree, node, proof)`` down to their leaves.

    ``proof`` lists the neighbours passed from the root on, highest first.
    """
    spark = requests.sparkSession
    wanted = []
    for _ in range(depth):
        block = F.floor(F.col("place") / SPAN).cast("long")
        wanted.append(requests.groupBy("tree", block.alias("block"))
                      .agg(F.collect_list(F.struct((F.col("place") % SPAN).cast("int").alias("at"), "place", "item")).alias("items")))
        requests = wanted[-1].select("tree", F.col("block").alias("place"), F.lit(None).alias("item"))
    if not depth:
        return requests.join(tops, "tree").select("tree", "item", "node", "proof")
    at = tops.withColumn("block", F.lit(0).cast("long"))
    power = F.array(*map(F.lit, _POWERS))

    def passed(levels: Column, place: Column) -> Column:
        def step(level: Column) -> Column:
            run = F.slice(F.get(levels, level), F.floor(place / F.get(power, level + 1)).cast("int") * FAN + 1, FAN)
            digit = F.floor(place / F.get(power, level)).cast("int") % FAN
            return F.struct(F.array_join(F.slice(run, 1, digit), "").alias("left"),
                            F.array_join(F.slice(run, digit + 2, FAN), "").alias("right"))

        height = F.size(levels) - 1
        return F.when(height > 0, F.transform(F.sequence(height - 1, F.lit(0), F.lit(-1)), step)).otherwise(F.array().cast(PROOF))

    for tier in reversed(range(depth)):
        # Equal nodes have equal children, so one record of each digest is enough.
        records = spark.read.parquet(f"{path}/{tier}").select("node", "levels").dropDuplicates(["node"])
        found = at.join(wanted[tier], ["tree", "block"]).join(records, "node")
        items = F.transform("items", lambda r: F.struct(
            r["place"].alias("block"), r["item"].alias("item"), F.get(F.get("levels", F.lit(0)), r["at"]).alias("node"),
            F.concat("proof", passed(F.col("levels"), r["at"])).alias("proof")))
        at = found.select("tree", F.inline(items))
    return at.select("tree", "item", "node", "proof")


def _tree(group: str) -> Column:
    """A key for joins that is never null and sorts as the group does, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))


def rank_leaves(leaves: DataFrame, group: str, order_by: list[str]) -> DataFrame:
    """Add ``tree`` and ``place``: a leaf's group and its position there from 0. Ties go by all columns in ``order_by``."""
    ranked = global_rank(leaves.withColumn("tree", _tree(group)), order_by, "place", ["tree"])
    return ranked.withColumn("place", F.col("place") - 1)


def write_manifest(leaves: DataFrame, path: str) -> Manifest:
    """Store the tree over ``leaves(tree, place, leaf)``, as ``rank_leaves`` numbers them, under the new folder ``path``."""
    tops, leaf_depth = _grow(leaves.select("tree", "place", F.col("leaf").alias("node")), f"{path}/leaves")
    groups = global_rank(tops, ["tree"], "place").select("tree", F.col("place") - 1, "node").toDF("name", "place", "node")
    groups.write.parquet(f"{path}/groups")
    groups = leaves.sparkSession.read.parquet(f"{path}/groups")
    top, group_depth = _grow(groups.select(F.lit("").alias("tree"), "place", "node"), f"{path}/above")
    root = top.first()
    return Manifest(path, group_depth, leaf_depth, root["node"] if root else None)


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """The columns ``item``, ``leaf``, ``subroot`` and ``proof`` for ``requests(tree, place, item)``.

    ``leaf`` is the stored digest at the requested place and ``subroot`` its group's; ``proof`` holds
    the neighbours of each run from the leaf up, as digests before and after it. Repeated requests are
    answered each; places that the tree doesn't have give a null leaf or no row.
    """
    spark = requests.sparkSession
    none = F.array().cast(PROOF)
    names = spark.read.parquet(f"{manifest.path}/groups").select(F.lit("").alias("tree"), "place", F.col("name").alias("item"))
    top = spark.createDataFrame([("", manifest.root)], "tree string, node string").withColumn("proof", none)
    groups = _descend(top, names, f"{manifest.path}/above", manifest.group_depth)
    groups = groups.select(F.col("item").alias("tree"), "node", "proof")
    found = _descend(groups, requests, f"{manifest.path}/leaves", manifest.leaf_depth)
    return found.join(groups.select("tree", F.col("node").alias("subroot")), "tree").select(
        "item", F.col("node").alias("leaf"), "subroot", F.reverse("proof").alias("proof"))
