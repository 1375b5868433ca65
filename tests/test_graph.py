"""Graph algorithms against plain-Python versions on small networks."""

from __future__ import annotations

import re
from collections import deque

import numpy as np
import pytest

from mailnet.operators import graph as G
from mailnet.plans.reports import archive_edges

# A small made-up network with two weak components, a cycle, a triangle,
# case variants and a node that only receives.
SMALL = [
    ("a", "b", 2), ("b", "c", 1), ("c", "a", 3), ("c", "d", 1), ("d", "e", 1),
    ("e", "d", 2), ("A", "a", 1), ("x", "y", 5), ("y", "z", 1), ("b", "d", 1), ("a", "c", 1),
]


@pytest.fixture(scope="module", params=["small", "archive"])
def graph(request, spark, sf001):
    if request.param == "small":
        edges = spark.createDataFrame(SMALL, "src string, dst string, weight long")
    else:
        edges = G.checkpoint(archive_edges(spark, sf001))
    rows = [(r.src, r.dst, r.weight) for r in edges.collect()]
    return edges, rows


def _nodes(rows):
    return sorted({s for s, _, _ in rows} | {d for _, d, _ in rows})


def _reach(adj, start):
    seen, todo = {start}, [start]
    while todo:
        for n in adj.get(todo.pop(), ()):
            if n not in seen:
                seen.add(n)
                todo.append(n)
    return seen


def test_weak_components(graph):
    edges, rows = graph
    adj = {}
    for s, d, _ in rows:
        adj.setdefault(s, set()).add(d)
        adj.setdefault(d, set()).add(s)
    expected = {n: min(_reach(adj, n)) for n in _nodes(rows)}
    got = {r.node: r.component for r in G.weakly_connected_components(edges).collect()}
    assert got == expected


def test_strong_components(graph):
    edges, rows = graph
    fwd, bwd = {}, {}
    for s, d, _ in rows:
        fwd.setdefault(s, set()).add(d)
        bwd.setdefault(d, set()).add(s)
    expected = {n: min(_reach(fwd, n) & _reach(bwd, n)) for n in _nodes(rows)}
    got = {r.node: r.component for r in G.strongly_connected_components(edges).collect()}
    assert got == expected


def test_hop_distances(graph):
    edges, rows = graph
    adj = {}
    for s, d, _ in rows:
        adj.setdefault(s, set()).add(d)
    source = rows[0][0]
    dist, todo = {source: 0}, deque([source])
    while todo:
        u = todo.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    got = {r.node: r.hops for r in G.hop_distances(edges, source).collect()}
    assert got == dist
    assert G.hop_distances(edges, "nobody@nowhere").count() == 0


def _undirected(rows):
    adj = {}
    for s, d, _ in rows:
        if s != d:
            adj.setdefault(s, set()).add(d)
            adj.setdefault(d, set()).add(s)
    return adj


def test_core_numbers(graph):
    edges, rows = graph
    adj = _undirected(rows)
    deg = {n: len(v) for n, v in adj.items()}
    core, left = {}, set(adj)
    k = 0
    while left:
        k = max(k, min(deg[n] for n in left))
        peel = [n for n in left if deg[n] <= k]
        while peel:
            n = peel.pop()
            if n not in left:
                continue
            left.discard(n)
            core[n] = k
            for m in adj[n]:
                if m in left:
                    deg[m] -= 1
                    if deg[m] <= k:
                        peel.append(m)
    got = {r.node: r.core for r in G.core_numbers(edges).collect()}
    assert got == core


def test_triangles(graph):
    edges, rows = graph
    adj = _undirected(rows)
    expected = {n: sum(1 for a in adj[n] for b in adj[n] if a < b and b in adj[a]) for n in adj}
    got = {r.node: r.triangles for r in G.triangle_counts(edges).collect()}
    assert got == expected


def _matrix(rows):
    nodes = _nodes(rows)
    ix = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for s, d, x in rows:
        w[ix[s], ix[d]] += x
    return nodes, ix, w


def test_pagerank(graph):
    edges, rows = graph
    nodes, ix, w = _matrix(rows)
    n = len(nodes)
    out = w.sum(1)
    p = np.where(out[:, None] > 0, w / np.maximum(out[:, None], 1), 1.0 / n)
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        r = 0.15 / n + 0.85 * p.T @ r
    got = {row.node: row.rank for row in G.weighted_pagerank(edges).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - r[ix[k]]) for k in nodes) < 1e-8


def test_hits(graph):
    edges, rows = graph
    nodes, ix, w = _matrix(rows)
    h = np.ones(len(nodes))
    for _ in range(5000):
        a = w.T @ h
        a /= a.sum()
        h = w @ a
        h /= h.sum()
    got = {row.node: (row.hub, row.authority) for row in G.hits_scores(edges).collect()}
    assert max(abs(got[k][0] - h[ix[k]]) for k in nodes) < 1e-8
    assert max(abs(got[k][1] - a[ix[k]]) for k in nodes) < 1e-8


def test_label_propagation_partitions_nodes(graph):
    edges, rows = graph
    got = {r.node: r.community for r in G.label_propagation(edges).collect()}
    assert set(got) == set(_nodes(rows))
    assert set(got.values()) <= set(got)


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src string, dst string, weight long")


def test_communities_hold_together(spark):
    group = lambda names: [(a, b, 5) for a in names for b in names if a < b]
    pairs = [("x", "y", 1), ("y", "x", 2)] + [("hub", f"leaf{i}", 3) for i in range(6)]
    bridge = group("abcd") + group("mnop") + [("d", "m", 1)]
    got = {r.node: r.community for r in G.label_propagation(_edges(spark, pairs + bridge)).collect()}
    for together in ("xy", ["hub", *(f"leaf{i}" for i in range(6))], "abcd", "mnop"):
        assert len({got[n] for n in together}) == 1
    assert len(set(got.values())) == 4


def test_communities_of_close_contacts_need_few_rounds(spark, monkeypatch):
    # Made-up network in which everybody writes to everybody.
    kept, keep = [], G._Rounds.keep
    monkeypatch.setattr(G._Rounds, "keep", lambda self, df: kept.append(self.name) or keep(self, df))
    everybody = [(f"n{a:02}", f"n{b:02}", 1) for a in range(30) for b in range(30) if a != b]
    got = G.label_propagation(spark.createDataFrame(everybody, "src string, dst string, weight long")).collect()
    assert len(got) == 30 and len({r.community for r in got}) == 1
    assert len(kept) < 20


def test_triangles_shuffle_numbers_not_addresses(graph):
    plan = G.triangle_counts(graph[0])._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join LeftSemi, \(\(b#\d+L = b#\d+L\) AND \(c#\d+L = c#\d+L\)\)", plan)
    assert re.search(r"\(b#\d+L < c#\d+L\)", plan)


def test_hits_tells_nearly_equal_parts_apart(spark):
    got = {r.node: (r.hub, r.authority) for r in G.hits_scores(_edges(spark, [("a", "b", 1000), ("c", "d", 999)])).collect()}
    assert got == {"a": (1.0, 0.0), "b": (0.0, 1.0), "c": (0.0, 0.0), "d": (0.0, 0.0)}


def test_measures_of_an_empty_network(spark):
    empty = _edges(spark, [])
    for measure in (G.weakly_connected_components, G.strongly_connected_components, G.weighted_pagerank,
                    G.hits_scores, G.core_numbers, G.triangle_counts, G.label_propagation):
        assert measure(empty).collect() == [], measure.__name__
