import random

import pytest

from sluice.operators import graph

EDGES = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "f"), ("d", "d"), ("g", "h"), ("h", "d")]
NODES = sorted({x for e in EDGES for x in e} | {"lonely"})


def brute_closure(edges):
    dist = {}
    for s, d in edges:
        dist[(s, d)] = 1
    for _ in NODES:
        for (s, m), d1 in list(dist.items()):
            for (m2, t), d2 in list(dist.items()):
                if m == m2 and dist.get((s, t), 10**9) > d1 + d2:
                    dist[(s, t)] = d1 + d2
    return dist


def test_reachability_matches_brute_force(spark):
    df = spark.createDataFrame(EDGES, "src string, dst string")
    got = {(r["src"], r["dst"]): r["distance"] for r in graph.reachability(df).collect()}
    assert got == brute_closure(EDGES)


def test_components(spark):
    nodes = spark.createDataFrame([(n,) for n in NODES], "node string")
    df = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r["node"]: r["component"] for r in graph.components(nodes, df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "g": "a", "h": "a", "e": "e", "f": "e", "lonely": "lonely"}


def test_pagerank_solves_the_equation(spark):
    nodes = spark.createDataFrame([(n,) for n in NODES], "node string")
    df = spark.createDataFrame(EDGES, "src string, dst string")
    ranks = {r["node"]: r["rank"] for r in graph.pagerank(nodes, df, tol=1e-14).collect()}
    n = len(NODES)
    out = {u: [v for s, v in EDGES if s == u] for u in NODES}
    dangling = sum(ranks[u] for u in NODES if not out[u])
    for v in NODES:
        incoming = sum(ranks[u] / len(out[u]) for u in NODES if v in out[u])
        expected = 0.15 / n + 0.85 * (incoming + dangling / n)
        assert abs(ranks[v] - expected) <= 1e-6 * expected
    assert abs(sum(ranks.values()) - 1) < 1e-9


def test_bfs_levels_smallest_top_on_shortest_path(spark):
    seeds = spark.createDataFrame([("t1", "t1"), ("t2", "t2")], "node string, label string")
    edges = spark.createDataFrame([("t2", "x"), ("t1", "y"), ("y", "x"), ("t1", "z"), ("t2", "z")], "src string, dst string")
    got = {r["node"]: (r["depth"], r["label"]) for r in graph.bfs_levels(seeds, edges).collect()}
    assert got == {"t1": (0, "t1"), "t2": (0, "t2"), "x": (1, "t2"), "y": (1, "t1"), "z": (1, "t1")}





def brute_layers(nodes, edges):
    """Layers by repeated relaxation over groups of nodes that reach each other."""
    reach = {n: {n} for n in nodes}
    for _ in nodes:
        for s, d in edges:
            reach[s] |= reach[d]
    group = {n: frozenset(m for m in nodes if m in reach[n] and n in reach[m]) for n in nodes}
    layer = {g: 1 for g in group.values()}
    for _ in nodes:
        for s, d in edges:
            if group[s] != group[d]:
                layer[group[d]] = max(layer[group[d]], layer[group[s]] + 1)
    return {n: layer[group[n]] for n in nodes}


def layers_of(spark, nodes, edges):
    got = graph.layers(
        spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame(edges, "src string, dst string")
    ).collect()
    assert len(got) == len(nodes)
    return {r["node"]: r["layer"] for r in got}


@pytest.mark.parametrize("n_edges", [15, 30, 60])
def test_layers_match_brute_force(spark, n_edges):
    draw = random.Random(n_edges)
    nodes = [f"n{draw.random()}" for _ in range(30)]
    edges = [(draw.choice(nodes), draw.choice(nodes)) for _ in range(n_edges)]
    assert layers_of(spark, nodes, edges) == brute_layers(nodes, edges)


def test_layers_of_a_long_chain_and_a_large_star(spark):
    chain = [f"n{random.Random(i).random()}" for i in range(1000)]
    star = [f"s{i}" for i in range(100_001)]
    edges = [*zip(chain, chain[1:]), (chain[3], chain[0]), *((star[0], s) for s in star[1:]), (chain[999], star[0])]
    got = layers_of(spark, chain + star, edges)
    assert [got[n] for n in chain] == [1, 1, 1, 1, *range(2, 998)]
    assert got[star[0]] == 998 and {got[s] for s in star[1:]} == {999}
