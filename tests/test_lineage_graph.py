"""Lineage graph queries against plain-Python graph algorithms on the same edges."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest

from sluice.plans import lineage


def _graph(spark, root):
    edges = {(r.parent, r.object_name) for r in lineage.lineage_edges(spark, root).collect() if r.parent != ""}
    objects = {r.object_name for r in lineage.lineage_parents(spark, root).collect()}
    nodes = objects | {p for p, _ in edges}
    return nodes, edges


def _reach(nodes, succ):
    out = {}
    for v in nodes:
        dist, frontier, d = {}, [v], 0
        while frontier:
            d += 1
            nxt = []
            for u in frontier:
                for w in succ[u]:
                    if w not in dist:
                        dist[w] = d
                        nxt.append(w)
            frontier = nxt
        out[v] = dist
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_graph_queries_match_python(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    nodes, edges = _graph(spark, root)
    down, up = collections.defaultdict(set), collections.defaultdict(set)
    for p, o in edges:
        down[p].add(o)
        up[o].add(p)
    reach_down = _reach(nodes, down)

    got = {r.name: (r.direct_children, r.descendants) for r in lineage.lineage_downstream_impact(spark, root).collect()}
    assert got == {v: (len(down[v]), len(reach_down[v])) for v in nodes}

    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, o in edges:
        a, b = find(p), find(o)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.name: (r.component, r.component_size) for r in lineage.lineage_components(spark, root).collect()}
    assert got == want

    reach_up = _reach(nodes, up)
    want = {}
    for v in nodes:
        if v in reach_up[v]:
            scc = [u for u in nodes if u in reach_up[v] and v in reach_up[u]]
            want[v] = (reach_up[v][v], min(scc + [v]))
    got = {r.name: (r.cycle_length, r.cycle_group) for r in lineage.lineage_cycles(spark, root).collect()}
    assert got == want

    idx = {v: i for i, v in enumerate(sorted(nodes))}
    n = len(idx)
    outdeg = {v: len(up[v]) for v in nodes}
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = sum(r[idx[v]] for v in nodes if outdeg[v] == 0)
        nxt = np.full(n, 0.15 / n + 0.85 * dangling / n)
        for o, ps in up.items():
            for p in ps:
                nxt[idx[p]] += 0.85 * r[idx[o]] / outdeg[o]
        if np.abs(nxt - r).max() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.name: row.rank for row in lineage.lineage_pagerank(spark, root).collect()}
    assert set(got) == nodes
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-4 * r[idx[v]]
