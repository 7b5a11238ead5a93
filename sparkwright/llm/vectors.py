"""Near-duplicate vectors by inverted lists and product quantisation.

Vectors of length one are dealt into lists by their nearest coarse centroid, and what is
left of them is coded in eight subspaces of 256 centroids each. A vector then searches the
lists that a neighbour within reach could lie in: it compares itself with the codes by
table look-up (its own side is exact), and computes the cosine in double precision for
every code that its quantisation error leaves in reach.

Lists and the vectors that search them meet in blocks of bounded size, so a crowded list
is spread over many tasks. Each block returns link counts and a spanning star per local
group, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.components import connected_components
from sparkwright.session import checkpointed, ship_package

# Vectors that the centroids are fitted on, drawn by a hash of their values.
SAMPLE = 20_000
MOST_LISTS = 4096
SUBSPACES, CODES = 8, 256
BLOCK = 2048
# Numbers that a task holds in one working array, whatever the number of lists and the length of the vectors.
CELLS = 1 << 20
# Share of the search radius within which a vector searches beyond the border between two lists. Of two
# neighbours on either side of a border, one lies within half the radius of it, so at least that one finds the other.
REACH = 0.5


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def k_means(x: np.ndarray, k: int, rounds: int = 8, seed: int = 10) -> np.ndarray:
    """``k`` centroids of the rows of ``x`` (fewer rows: the rows themselves)."""
    if len(x) <= k:
        return x.copy()
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(rounds):
        near = _nearest(x, centres)
        counts = np.bincount(near, minlength=k)
        sums = np.stack([np.bincount(near, x[:, d], k) for d in range(x.shape[1])], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres.astype(np.float32)


class Index:
    """Coarse centroids and the code books of the subspaces."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = k_means(sample, lists)
        rest = sample - self.centres[_nearest(sample, self.centres)]
        self.cuts = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
        self.books = [k_means(rest[:, a:b], CODES) for a, b in zip(self.cuts, self.cuts[1:])]
        gaps = self.centres[:, None] - self.centres[None] if len(self.centres) <= 256 else None
        self.apart = np.sqrt((gaps ** 2).sum(-1)) if gaps is not None else np.sqrt(np.maximum(
            (self.centres ** 2).sum(1)[:, None] + (self.centres ** 2).sum(1) - 2 * self.centres @ self.centres.T, 0))

    def encode(self, x: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the rows and the length of what the codes leave out."""
        rest = x - self.centres[near]
        codes = np.stack([_nearest(rest[:, a:b], book) for a, b, book in zip(self.cuts, self.cuts[1:], self.books)], axis=1)
        back = np.concatenate([book[codes[:, m]] for m, book in enumerate(self.books)], axis=1)
        return codes.astype(np.uint8), np.sqrt(((rest - back) ** 2).sum(axis=1))

    def probes(self, x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows and lists to search, those whose border lies within reach, and the list that each row lies in."""
        far = np.maximum((x ** 2).sum(1)[:, None] + (self.centres ** 2).sum(1) - 2 * x @ self.centres.T, 0)
        near = far.argmin(axis=1)
        beyond = (far - far[np.arange(len(x)), near][:, None]) / np.maximum(2 * self.apart[near], 1e-9)
        beyond[np.arange(len(x)), near] = 0
        return *np.nonzero(beyond <= radius * REACH), near

    def distances(self, x: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """From each row of ``x`` to each coded vector of a list, by tables of the row's subspace distances."""
        rest = x - self.centres[centre]
        total = np.zeros((len(x), len(codes)), np.float32)
        for m, (a, b, book) in enumerate(zip(self.cuts, self.cuts[1:], self.books)):
            part = rest[:, a:b]
            table = (part ** 2).sum(1)[:, None] + (book ** 2).sum(1) - 2 * part @ book.T
            total += table[:, codes[:, m]]
        return np.sqrt(np.maximum(total, 0))


def _local_groups(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For links between node ids: the smallest id each link's ends reach within this set of links."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return np.stack([ids, ids[root]])
        root = new


def _unit(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1)[:, None]
    return x / np.sqrt((x ** 2).sum(axis=1))[:, None]


def near_vectors(vectors: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id",
                 embedding: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors are linked at a cosine of at least ``cosine``. ``n_links`` counts the other
    rows linked to a row, ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the row that bears it. Vectors that are null, empty, zero or hold a null or
    non-finite value, those of another length than the most common one, and rows with a null id stand alone.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("v"))
    if rows.schema["v"].dataType.elementType.typeName() != "float":  # half the bytes, and the same values
        rows = rows.withColumn("v", F.col("v").cast("array<double>"))
    size = rows.where("v is not null").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce((F.size("v") == (size["n"] if size else 0)) & finite & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("usable", usable & F.col("vec_id").isNotNull())
    # Equal vectors are one node with a weight.
    nodes = checkpointed(rows.where("usable").groupBy("v").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight")))
    count = nodes.count()
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not count:
        return alone.withColumn("kept", F.lit(True))

    sample = nodes.orderBy(F.xxhash64("v")).limit(SAMPLE).select("v").toPandas()
    # More lists mean fewer comparisons and more copies of every vector.
    lists = max(1, min(MOST_LISTS, math.isqrt(count)))
    index = spark.sparkContext.broadcast(Index(_unit(sample["v"]).astype(np.float32), lists))
    radius = math.sqrt(2 - 2 * cosine)

    def place(batches):
        step = max(1, CELLS // len(index.value.centres))
        for pdf in (whole.iloc[at:at + step] for whole in batches for at in range(0, len(whole), step)):
            x = _unit(pdf["v"]).astype(np.float32)
            row, searched, own = index.value.probes(x, radius)
            home = searched == own[row]
            lists = np.split(searched, np.searchsorted(row, np.arange(1, len(x))))
            yield pd.DataFrame({"list": searched, "node": pdf["node"].to_numpy()[row], "weight": pdf["weight"].to_numpy()[row],
                                "v": pdf["v"].to_numpy()[row], "home": home, "lives": own[row],
                                "searched": [lists[i] if at_home else None for i, at_home in zip(row, home)]})

    schema = f"list long, node long, weight long, v {nodes.schema['v'].dataType.simpleString()}, home boolean, lives long, searched array<long>"
    placed = checkpointed(nodes.mapInPandas(place, schema))
    sizes = placed.groupBy("list").agg(F.ceil(F.sum(F.col("home").cast("int")) / BLOCK).alias("homes"),
                                       F.ceil(F.count(F.lit(1)) / BLOCK).alias("visits"))
    placed = placed.join(sizes.where("homes > 0"), "list")
    # A list's own vectors lie in one block each; whoever searches it goes to all of these.
    slot = F.xxhash64("node", F.lit("slot"))
    members = placed.where("home").select("list", F.pmod(slot, "homes").alias("block"), "node", "weight", "v", "searched",
                                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("visits") - 1)).alias("visit"))
    queries = placed.select("list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("homes") - 1)).alias("block"), "node",
                            "weight", "v", "lives", F.pmod(slot, "visits").alias("visit"))
    queries = queries.toDF(*queries.columns)  # new columns, so that Spark tells the two sides apart

    def compare(key, own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        nothing = pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
        if not len(own) or not len(asking):
            return nothing
        x, q = _unit(own["v"]), _unit(asking["v"])
        codes, error = index.value.encode(x.astype(np.float32), np.full(len(own), int(key[0])))
        lists = len(index.value.centres)
        searched = np.repeat(np.arange(len(own)), own["searched"].map(len)) * lists + np.concatenate(own["searched"].to_numpy())
        nodes = [side["node"].to_numpy() for side in (asking, own)]
        weights = [side["weight"].to_numpy() for side in (asking, own)]
        lives = asking["lives"].to_numpy()
        links, stars = [np.zeros(len(side), np.int64) for side in (asking, own)], []
        step = max(1, CELLS // (4 * len(own)))
        for at in range(0, len(q), step):
            some = q[at:at + step]
            far = index.value.distances(some.astype(np.float32), int(key[0]), codes)
            i, j = np.nonzero(far <= radius + error + 1e-3)
            few = max(1, CELLS // x.shape[1])
            ok = [np.einsum("ij,ij->i", some[i[k:k + few]], x[j[k:k + few]]) >= cosine for k in range(0, len(i), few)]
            if not any(part.any() for part in ok):
                continue
            ok = np.concatenate(ok)
            i, j = i[ok] + at, j[ok]
            # A vector that doesn't search the list of the one that found it has the link counted here.
            unseen = ~np.isin(j * lists + lives[i], searched)
            np.add.at(links[0], i, weights[1][j])
            np.add.at(links[1], j[unseen], weights[0][i[unseen]])
            stars.append(_local_groups(nodes[0][i], nodes[1][j]))
        if not stars:
            return nothing
        node, root = _local_groups(*np.concatenate(stars, axis=1))
        counts = [pd.DataFrame({"node": side, "links": n, "root": side})[n > 0] for side, n in zip(nodes, links)]
        return pd.concat([*counts, pd.DataFrame({"node": node, "links": 0, "root": root})])

    keys = ["list", "block", "visit"]
    found = checkpointed(members.groupBy(*keys).cogroup(queries.groupBy(*keys))
                         .applyInPandas(compare, "node long, links long, root long"))
    # Every vector finds itself (and its equals) once, in its own list.
    links = found.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    groups = connected_components(found.where("node <> root"), "node", "root")
    same = nodes.join(links, "node", "left").join(groups, "node", "left")
    same = same.select("v", F.greatest(F.coalesce("n_links", F.lit(0)), F.col("weight") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id"))
    linked = rows.where("usable").join(same, "v").select("vec_id", "n_links", "component_id")
    everyone = linked.unionByName(alone)
    return everyone.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
