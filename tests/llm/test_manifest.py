"""Dataset proofs against a plain tree built here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sparkwright.llm.manifest import digest, fold, prove, rank_leaves, write_manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Top of a tree of threes, and for each leaf its neighbours from the leaf up."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for s in runs:
            run = nodes[s:s + 3]
            for k in range(len(run)):
                for i in below[s + k]:
                    proofs[i].append(("".join(run[:k]), "".join(run[k + 1:])))
        nodes, below = [sha(*nodes[s:s + 3]) for s in runs], [sum(below[s:s + 3], []) for s in runs]
    return nodes[0], proofs


def test_digest_tells_nulls_and_joined_values_apart(spark):
    row = spark.createDataFrame([(7, None, "é|")], "a long, b string, c string").select(digest("a", "b", "c")).first()
    assert row[0] == sha("1:7", "-", "3:é|")


# 800 leaves need records in two tiers; a group of one leaf needs none.
SIZES = {None: 1, "": 3, "a": 800, "b": 5, "é": 28}


def test_proofs_equal_a_plain_tree(spark, tmp_path):
    rows = [(k, group) for group, n in SIZES.items() for k in range(n)] + [(2, "b"), (None, "b")]
    leaves = spark.createDataFrame(rows, "id long, source string").withColumn("leaf", digest("id", "source"))
    leaves = rank_leaves(leaves, "source", ["id", "leaf"])
    manifest = write_manifest(leaves, f"{tmp_path}/new")
    got = prove(manifest, leaves.select("tree", "place", F.struct("id", "source").alias("item")))
    got = got.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == len(rows)
    tops, want = [], []
    for group in sorted(SIZES, key=lambda g: (g is not None, (g or "").encode())):
        ids = sorted((i for i, g in rows if g == group), key=lambda i: (i is not None, i))
        nodes = [sha("-" if i is None else f"{len(str(i))}:{i}", "-" if group is None else f"{len(group.encode())}:{group}") for i in ids]
        top, proofs = climb(nodes)
        tops.append(top)
        want.append([(i, group, node, top, proof) for i, node, proof in zip(ids, nodes, proofs)])
    root, above = climb(tops)
    assert manifest.root == root and {r.folded for r in got} == {root}
    key = repr
    assert sorted(((r.item.id, r.item.source, r.leaf, r.subroot, [tuple(s) for s in r.proof]) for r in got), key=key) == sorted(
        ((i, g, node, top, proof + up) for one, up in zip(want, above) for i, g, node, top, proof in one), key=key)


@pytest.mark.parametrize("n", [0, 1])
def test_tiny_tables(spark, tmp_path, n):
    leaves = rank_leaves(spark.range(n).select("id", F.lit(None).cast("string").alias("source"), digest("id").alias("leaf")), "source", ["id"])
    manifest = write_manifest(leaves, f"{tmp_path}/new")
    got = prove(manifest, leaves.select("tree", "place", F.col("id").alias("item"))).collect()
    assert manifest.root == (sha("1:0") if n else None) and [r.proof for r in got] == [[]] * n
