import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql

from sparkwright.operators import graph
from sparkwright.plans import key_value, links

SQL_CASES = [
    (links.parse_links, links.PARSE_LINKS_SQL),
    (links.link_adjacency, links.LINK_ADJACENCY_SQL),
    (links.inbound_contributions, links.INBOUND_CONTRIBUTIONS_SQL),
    (links.pagerank, links.PAGERANK_SQL),
    (links.link_degree_histogram, links.LINK_DEGREE_HISTOGRAM_SQL),
    (key_value.kv_hash_load, key_value.KV_HASH_LOAD_SQL),
    (key_value.item_history_cogroup, key_value.ITEM_HISTORY_COGROUP_SQL),
    (key_value.top_items_by_history, key_value.TOP_ITEMS_BY_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_odd_tables_match_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def edges_of(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


SMALL = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "e"), ("d", "c")]


def test_pagerank_one_and_two_rounds(spark):
    one = {r.node: r.rank for r in graph.pagerank(edges_of(spark, SMALL), rounds=1).collect()}
    assert one == pytest.approx({"a": 0.575, "b": 0.575, "e": 0.575, "c": 2.275})
    two = {r.node: r.rank for r in graph.pagerank(edges_of(spark, SMALL), rounds=2).collect()}
    assert two == pytest.approx({"a": 1.116875, "e": 1.116875, "b": 0.394375, "c": 0.883125})


def test_parse_edges_fields(spark):
    # Made-up link lines: tabs, mixed separators, a third field, one field, blank, self link.
    lines = spark.createDataFrame([(x,) for x in ["a b", " a\tb", "a  c extra", "solo", "", "x x", "A b"]],
                                  "line string")
    got = sorted((r.src, r.dst) for r in graph.parse_edges(lines).collect())
    assert got == [("A", "b"), ("a", "b"), ("a", "c"), ("x", "x")]


def test_mass_flow_small(spark):
    edges = edges_of(spark, [("a", "b"), ("a", "c"), ("b", "a"), ("c", "b")])
    got = {r.node: (r.mass, r.rounds) for r in graph.mass_flow(edges, initial=10.0).collect()}
    assert {k: v[0] for k, v in got.items()} == pytest.approx({"a": 12.0, "b": 12.0, "c": 6.0}, abs=1e-6)
    assert len({v[1] for v in got.values()}) == 1


def test_mass_flow_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    nodes = [f"n{i}" for i in range(12)]
    pairs = sorted({(nodes[rng.integers(12)], nodes[rng.integers(12)]) for _ in range(25)})
    got = {r.node: (r.mass, r.rounds) for r in graph.mass_flow(edges_of(spark, pairs), max_rounds=30).collect()}
    present = sorted({x for p in pairs for x in p})
    idx = {n: i for i, n in enumerate(present)}
    out = {n: [d for s, d in pairs if s == n] for n in present}
    mass = np.ones(len(present))
    rounds = 0
    while rounds < 30:
        rounds += 1
        new = np.zeros_like(mass)
        for n in present:
            if out[n]:
                for d in out[n]:
                    new[idx[d]] += mass[idx[n]] / len(out[n])
            else:
                new[idx[n]] += mass[idx[n]]
        change = np.abs(new - mass).max()
        mass = new
        if change <= 1e-9:
            break
    assert {n: got[n][0] for n in present} == pytest.approx({n: mass[idx[n]] for n in present}, abs=1e-9)
    assert all(v[1] == rounds for v in got.values())
    assert sum(v[0] for v in got.values()) == pytest.approx(len(present))


def test_inbound_contributions_sum(spark, sf001):
    total = sum(r.contribution for r in links.inbound_contributions(spark, sf001).collect())
    sources = links.link_adjacency(spark, sf001).count()
    assert total == pytest.approx(sources)


def test_pagerank_until_stable_is_a_fixed_point(spark):
    edges = edges_of(spark, SMALL)
    stable = graph.pagerank_until_stable(edges, tol=1e-10, max_rounds=200).collect()
    ranks = {r.node: r.rank for r in stable}
    assert stable[0].rounds < 200
    again = graph.contributions(graph.weighted_edges(edges),
                                spark.createDataFrame(list(ranks.items()), "node string, rank double")).collect()
    nxt = {r.node: 0.15 + 0.85 * r.received for r in again}
    assert nxt == pytest.approx(ranks, abs=1e-8)


def test_components_of_chains_and_a_hub(spark):
    from sparkwright.operators.components import connected_components

    chain = [(i, i + 1) for i in range(100, 180)]
    hub = [(500, 501 + i) for i in range(300)]
    got = connected_components(spark.createDataFrame([*chain[::-1], *hub, (9, 9), (None, 3)], "a long, b long"), "b", "a").collect()
    want = {**{i: 100 for i in range(100, 181)}, **{i: 500 for i in range(500, 801)}, 9: 9}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_heavy_source_split_over_parts(spark):
    # One source holds most links; parts of two links force a split, and some parts stay empty.
    rows = [("hub", f"n{i}") for i in range(40)] + [(f"n{i}", "hub") for i in range(0, 40, 3)] + [("n1", "n2"), ("n2", "n1")]
    edges = spark.createDataFrame(rows, "src string, dst string")
    for run, rounds in ((graph.pagerank, {"rounds": 4}), (graph.mass_flow, {"max_rounds": 4})):
        whole = {r[0]: r[1] for r in run(edges, **rounds).collect()}
        split = {r[0]: r[1] for r in run(edges, part_links=2, **rounds).collect()}
        assert whole.keys() == split.keys()
        assert all(abs(whole[k] - split[k]) < 1e-9 for k in whole)
    assert abs(sum(split.values()) - 41) < 1e-6  # all mass is still there


def test_cached_links_of_a_heavy_source_lie_in_several_partitions(spark):
    edges = spark.createDataFrame([("hub", f"n{i}") for i in range(200)], "src string, dst string")
    links = graph.SplitEdges(edges, part_links=20)
    assert links.edges.select(F.spark_partition_id()).distinct().count() > 1
    links.release()


def test_mass_flow_reads_the_links_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def read(src):
        seen.add(1)
        return src

    once = F.udf(read, "string").asNondeterministic()
    edges = edges_of(spark, SMALL).select(once("src").alias("src"), "dst")
    assert graph.mass_flow(edges, max_rounds=2).count() == 5
    assert seen.value == len(SMALL)
