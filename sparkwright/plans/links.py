"""Jobs over the raw link list (``link_lines``): edges, adjacency, PageRank, mass flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators import graph
from sparkwright.operators.components import connected_components
from sparkwright.sources.tables import read_table


def link_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.parse_edges(read_table(spark, root, "link_lines"))


def parse_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directed links ``(src, dst)`` from the link list."""
    return link_edges(spark, root)


PARSE_LINKS_SQL = r"""
SELECT DISTINCT f[1] AS src, f[2] AS dst FROM (
  SELECT list_filter(regexp_split_to_array(line,
           '[\s\x{0b}\p{Zs}\x{85}\x{2028}\x{2029}\x{1c}-\x{1f}]+'), lambda x: x <> '') AS f
  FROM link_lines) WHERE len(f) >= 2
"""


def link_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Per linking page: sorted distinct targets and out-degree."""
    return graph.adjacency(link_edges(spark, root))


LINK_ADJACENCY_SQL = r"""
SELECT src, list_sort(list(dst)) AS targets, count(*)::BIGINT AS out_degree
FROM (""" + PARSE_LINKS_SQL + r""") GROUP BY src
"""


def inbound_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Rank each page receives in one round when every linking page holds 1.0."""
    edges = link_edges(spark, root)
    weighted = graph.weighted_edges(edges)
    return (weighted.groupBy(F.col("dst").alias("node"))
            .agg(F.sum("weight").alias("contribution")))


INBOUND_CONTRIBUTIONS_SQL = r"""
WITH e AS (""" + PARSE_LINKS_SQL + r"""),
d AS (SELECT src, count(*) AS deg FROM e GROUP BY src)
SELECT e.dst AS node, sum(1.0 / d.deg) AS contribution FROM e JOIN d USING (src) GROUP BY e.dst
"""


def pagerank(spark: SparkSession, root: str, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Ten rounds of naive damped PageRank over the link list: ``(url, rank)``."""
    ranks = graph.pagerank(link_edges(spark, root), rounds=rounds, damping=damping)
    return ranks.select(F.col("node").alias("url"), "rank")


def _pagerank_sql(rounds: int = 10, damping: float = 0.85) -> str:
    parts = [r"e AS (" + PARSE_LINKS_SQL + ")",
             "w AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS weight FROM e)",
             "r0 AS (SELECT DISTINCT src AS node, 1.0 AS rank FROM e)"]
    for i in range(1, rounds + 1):
        parts.append(f"r{i} AS (SELECT w.dst AS node, {1 - damping!r} + {damping!r} * sum(r.rank * w.weight) AS rank "
                     f"FROM w JOIN r{i - 1} r ON w.src = r.node GROUP BY w.dst)")
    return "WITH " + ",\n".join(parts) + f"\nSELECT node AS url, rank FROM r{rounds}"


PAGERANK_SQL = _pagerank_sql()


def stationary_flow(spark: SparkSession, root: str, tol: float = 1e-9, max_rounds: int = 100) -> DataFrame:
    """Undamped mass flow over the link graph to a fixed point, with rounds used."""
    return graph.mass_flow(link_edges(spark, root), tol=tol, max_rounds=max_rounds)


def pagerank_converged(spark: SparkSession, root: str, tol: float = 1e-6, max_rounds: int = 50) -> DataFrame:
    """Naive damped PageRank until the largest rank change is at most ``tol``: ``url, rank, rounds``."""
    ranks = graph.pagerank_until_stable(link_edges(spark, root), tol=tol, max_rounds=max_rounds)
    return ranks.select(F.col("node").alias("url"), "rank", "rounds")


def link_degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Pages per out-degree and per in-degree (``direction, degree, pages``), zeros included.

    Shows how concentrated the link graph is before ranking it: each edge adds
    to its source's out-degree and its target's in-degree in one aggregation
    (partial counts per task keep hub pages from skewing it).
    """
    edges = link_edges(spark, root)
    ends = (edges.select(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i"))
            .unionByName(edges.select(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i"))))
    degrees = ends.groupBy("node").agg(F.sum("o").cast("long").alias("out"), F.sum("i").cast("long").alias("inn"))
    both = degrees.select(F.explode(F.array(
        F.struct(F.lit("out").alias("direction"), F.col("out").alias("degree")),
        F.struct(F.lit("in").alias("direction"), F.col("inn").alias("degree")))).alias("d"))
    return both.groupBy("d.direction", "d.degree").agg(F.count(F.lit(1)).alias("pages"))


LINK_DEGREE_HISTOGRAM_SQL = r"""
WITH e AS (""" + PARSE_LINKS_SQL + r"""),
n AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
d AS (SELECT n.node, (SELECT count(*) FROM e WHERE e.src = n.node) AS o,
             (SELECT count(*) FROM e WHERE e.dst = n.node) AS i FROM n)
SELECT 'out' AS direction, o::BIGINT AS degree, count(*)::BIGINT AS pages FROM d GROUP BY o
UNION ALL
SELECT 'in' AS direction, i::BIGINT AS degree, count(*)::BIGINT AS pages FROM d GROUP BY i
"""


def link_components(spark: SparkSession, root: str) -> DataFrame:
    """Every page with the smallest url it hangs together with over links in any direction, and that island's size."""
    found = connected_components(parse_links(spark, root), "src", "dst")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("pages"))
    return found.join(sizes, "component").select(F.col("node").alias("url"), "component", "pages")
